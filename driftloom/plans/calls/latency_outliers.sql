WITH calls AS (
    SELECT DISTINCT prediction_id, model, latency_ms FROM prediction_logs
    WHERE NOT isnan(latency_ms)
), quartiles AS (
    SELECT model, quantile_cont(latency_ms, 0.25) AS q1, quantile_cont(latency_ms, 0.75) AS q3
    FROM calls GROUP BY model
)
SELECT prediction_id, model, latency_ms,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN latency_ms < lower_fence THEN lower_fence ELSE upper_fence END AS clipped_latency
FROM calls JOIN quartiles USING (model)
WHERE latency_ms < lower_fence - 1e-9 OR latency_ms > upper_fence + 1e-9
