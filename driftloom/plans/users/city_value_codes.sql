WITH users AS (
    SELECT DISTINCT user_id,
           lower(regexp_replace(city, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS plain
    FROM user_profiles WHERE city IS NOT NULL
), cities AS (
    SELECT CASE WHEN plain IN ('new york', 'nyc') THEN 'new_york'
                WHEN plain IN ('la', 'los angeles') THEN 'los_angeles' ELSE plain END AS city,
           count(*) AS n_users
    FROM users GROUP BY 1
)
SELECT city, row_number() OVER (ORDER BY city) - 1 AS code, n_users,
       n_users / sum(n_users) OVER () AS share,
       row_number() OVER (ORDER BY n_users DESC, city) AS frequency_rank
FROM cities
