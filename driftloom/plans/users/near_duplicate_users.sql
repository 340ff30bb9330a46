WITH users AS (
    SELECT DISTINCT user_id, joined_date,
           lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS plain
    FROM user_profiles WHERE joined_date <> ''
)
SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, (a.plain <> b.plain)::INT AS distance
FROM users a JOIN users b ON a.joined_date = b.joined_date AND a.user_id < b.user_id
WHERE a.plain <> '' AND b.plain <> '' AND abs(length(a.plain) - length(b.plain)) <= 1
  AND list_bool_or([
      left(a.plain, p) = left(b.plain, p)
      AND right(a.plain, greatest(length(a.plain), length(b.plain)) - p - 1)
        = right(b.plain, greatest(length(a.plain), length(b.plain)) - p - 1)
      FOR p IN range(greatest(length(a.plain), length(b.plain)))])
