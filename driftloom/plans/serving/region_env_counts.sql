WITH reports AS (
    SELECT unnest([region, 'All']) AS region, unnest([false, true]) AS is_total, 'n_' || env AS level
    FROM serving_stats WHERE region IS NOT NULL AND env IS NOT NULL
)
SELECT *
FROM (PIVOT reports ON level USING count(*) GROUP BY region, is_total)
JOIN (SELECT region, is_total, count(*) AS n_all FROM reports GROUP BY ALL) USING (region, is_total)
