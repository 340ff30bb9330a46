SELECT report_id, replica_id, ts, x AS latency_ms,
       x - lag(x) OVER w AS change,
       100 * (x / nullif(lag(x) OVER w, 0) - 1) AS pct_change,
       CASE WHEN count(x) OVER w = 4 THEN avg(x) OVER w END AS rolling_mean,
       CASE WHEN count(x) OVER w = 4 THEN stddev_samp(x) OVER w END AS rolling_std
FROM (SELECT *, if(isnan(latency_ms), NULL, latency_ms) AS x FROM serving_stats)
WINDOW w AS (PARTITION BY replica_id ORDER BY ts, report_id ROWS 3 PRECEDING)
