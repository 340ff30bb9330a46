WITH filled AS (
    SELECT DISTINCT
        user_id,
        coalesce(if(isnan(age), NULL, age), median(if(isnan(age), NULL, age)) OVER ()) AS age,
        coalesce(if(isnan(income), NULL, income), avg(if(isnan(income), NULL, income)) OVER ())
            AS income,
        coalesce(if(isnan(score), NULL, score), median(if(isnan(score), NULL, score)) OVER ())
            AS score,
        coalesce(category, 'UNKNOWN') AS category,
        lower(regexp_replace(coalesce(city, 'UNKNOWN'),
                             '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS city,
        regexp_extract(regexp_replace(salary_str, '[$,]', '', 'g'),
                       '^[\t-\r\x85\pZ]*(-?\d+(\.\d+)?)[\t-\r\x85\pZ]*$', 1) AS salary,
        regexp_extract(joined_date, '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$') AS joined_date
    FROM user_profiles
), fenced AS (
    SELECT *, quantile_cont(income, 0.25) OVER () AS q1, quantile_cont(income, 0.75) OVER () AS q3
    FROM filled
)
SELECT user_id,
       try_cast(trunc(age) AS INT) AS age,
       least(greatest(income, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS income,
       score,
       category,
       CASE WHEN city IN ('new york', 'nyc') THEN 'new_york'
            WHEN city IN ('la', 'los angeles') THEN 'los_angeles' ELSE city END AS city,
       try_cast(salary AS DOUBLE) AS salary,
       try_strptime(joined_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS joined_date
FROM fenced
