SELECT count(*) AS n, avg(x) AS mean, var_pop(x) AS variance, stddev_pop(x) AS std,
       min(x) AS min, max(x) AS max, max(x) - min(x) AS value_range,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99,
       avg((x > 150)::INT) AS share_slow
FROM (SELECT latency_ms AS x FROM prediction_logs WHERE NOT isnan(latency_ms))
