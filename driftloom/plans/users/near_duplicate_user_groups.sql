WITH RECURSIVE users AS (
    SELECT DISTINCT user_id, nullif(joined_date, '') AS joined_date,
           lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS plain
    FROM user_profiles
), matches AS MATERIALIZED (
    SELECT a.user_id AS one, b.user_id AS other
    FROM users a JOIN users b ON a.joined_date = b.joined_date AND a.user_id <> b.user_id
    WHERE a.plain <> '' AND b.plain <> '' AND abs(length(a.plain) - length(b.plain)) <= 1
      AND list_bool_or([
          left(a.plain, p) = left(b.plain, p)
          AND right(a.plain, greatest(length(a.plain), length(b.plain)) - p - 1)
            = right(b.plain, greatest(length(a.plain), length(b.plain)) - p - 1)
          FOR p IN range(greatest(length(a.plain), length(b.plain)))])
), reach AS (
    SELECT user_id, user_id AS reached FROM users
    UNION
    SELECT user_id, other FROM reach JOIN matches ON one = reached
)
SELECT user_id, min(reached) AS kept_user_id, count(*) AS group_size FROM reach GROUP BY user_id
