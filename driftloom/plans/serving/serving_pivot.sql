SELECT coalesce(s.model, 'All') AS model, grouping(s.model) = 1 AS is_total,
       avg(l) FILTER (env = 'prod') AS latency_ms_prod,
       avg(l) FILTER (env = 'staging') AS latency_ms_staging,
       avg(l) FILTER (env = 'dev') AS latency_ms_dev,
       avg(l) AS latency_ms_all,
       avg(a) FILTER (env = 'prod') AS accuracy_prod,
       avg(a) FILTER (env = 'staging') AS accuracy_staging,
       avg(a) FILTER (env = 'dev') AS accuracy_dev,
       avg(a) AS accuracy_all
FROM (SELECT *, if(isnan(latency_ms), NULL, latency_ms) AS l,
             if(isnan(accuracy), NULL, accuracy) AS a FROM serving_stats) s
WHERE s.model IS NOT NULL AND env IS NOT NULL
GROUP BY ROLLUP (s.model)
