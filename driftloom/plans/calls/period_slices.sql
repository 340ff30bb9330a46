SELECT DISTINCT
    CASE WHEN strftime(ts, '%Y-%m') = '2024-01' THEN 'january'
         WHEN ts::DATE BETWEEN '2024-02-01' AND '2024-02-07' THEN 'february_week_1'
         WHEN ts >= '2024-03-01' THEN 'march_onwards' END AS period_name,
    prediction_id, ts, model, if(isnan(latency_ms), NULL, latency_ms) AS latency_ms
FROM prediction_logs
WHERE period_name IS NOT NULL
