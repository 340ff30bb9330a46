WITH reports AS (
    SELECT report_id, model, error_count, if(isnan(latency_ms), NULL, latency_ms) AS x
    FROM serving_stats
), models AS (
    SELECT model, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_samp(x) END AS std,
           median(error_count) AS errors
    FROM reports GROUP BY model
)
SELECT report_id, model, mean AS model_mean_latency, x - mean AS latency_vs_model,
       (x - mean) / std AS latency_zscore, errors AS model_median_errors,
       coalesce(error_count > errors, false) AS high_error
FROM reports LEFT JOIN models USING (model)
