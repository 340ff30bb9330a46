SELECT model, env, count(*) AS n_reports, count(x) AS n_values, count(DISTINCT x) AS n_distinct,
       coalesce(sum(x), 0) AS sum_latency, avg(x) AS mean_latency,
       min(x) AS min_latency, max(x) AS max_latency,
       median(x) AS median_latency, stddev_samp(x) AS std_latency,
       first(x ORDER BY ts, report_id) FILTER (x IS NOT NULL) AS first_latency,
       last(x ORDER BY ts, report_id) FILTER (x IS NOT NULL) AS last_latency
FROM (SELECT *, if(isnan(latency_ms), NULL, latency_ms) AS x FROM serving_stats)
WHERE model IS NOT NULL AND env IS NOT NULL GROUP BY model, env
