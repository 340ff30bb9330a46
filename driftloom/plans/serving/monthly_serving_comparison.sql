SELECT model, env, region,
       nullif(count(*) FILTER (month(ts) = 1), 0) AS n_reports_jan,
       avg(if(isnan(latency_ms), NULL, latency_ms)) FILTER (month(ts) = 1) AS latency_ms_jan,
       avg(if(isnan(accuracy), NULL, accuracy)) FILTER (month(ts) = 1) AS accuracy_jan,
       nullif(count(*) FILTER (month(ts) = 3), 0) AS n_reports_mar,
       avg(if(isnan(latency_ms), NULL, latency_ms)) FILTER (month(ts) = 3) AS latency_ms_mar,
       avg(if(isnan(accuracy), NULL, accuracy)) FILTER (month(ts) = 3) AS accuracy_mar
FROM serving_stats
WHERE year(ts) = 2024 AND month(ts) IN (1, 3)
GROUP BY model, env, region
