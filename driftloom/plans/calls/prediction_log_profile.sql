WITH cells AS (
    SELECT
        unnest(['pred_score', 'pred_label', 'true_label', 'latency_ms', 'errors', 'feature_age',
                'feature_income', 'prediction_id', 'ts', 'logged_at', 'model', 'user_id'])
            AS column_name,
        unnest(['double', 'int', 'int', 'double', 'int', 'double',
                'double', 'bigint', 'timestamp_ntz', 'timestamp_ntz', 'string', 'bigint'])
            AS data_type,
        nullif(unnest([pred_score, pred_label, true_label, latency_ms, errors, feature_age,
                       feature_income]), 'NaN') AS x,
        unnest([NULL, NULL, NULL, NULL, NULL, NULL, NULL, prediction_id::VARCHAR, ts::VARCHAR,
                logged_at::VARCHAR, model, user_id::VARCHAR]) AS other
    FROM prediction_logs
)
SELECT column_name, data_type,
       count(*) - count(x) - count(other) AS n_null, 100 * n_null / count(*) AS null_pct,
       count(DISTINCT x) + count(DISTINCT other) AS n_unique,
       100 * n_unique / count(*) AS unique_pct,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25,
       median(x) AS median, quantile_cont(x, 0.75) AS p75, max(x) AS max,
       CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew
FROM cells GROUP BY column_name, data_type
