SELECT report_id, upper(model || '/' || env) AS deployment, strftime(ts, '%m-%d') AS day,
       round_even(1000 * (1000 * error_count / nullif(requests, 0)), 0) / 1000
           AS errors_per_thousand,
       CASE WHEN x = 0 THEN '-inf'::DOUBLE WHEN x > 0 THEN round(ln(x), 3) END AS log_latency,
       coalesce(x <= 150, false) AS within_service_level
FROM (SELECT *, if(isnan(latency_ms), NULL, latency_ms) AS x FROM serving_stats)
