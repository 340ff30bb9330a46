SELECT model, log_date,
       (row_number() OVER (PARTITION BY model, log_date ORDER BY latency_ms DESC,
           prediction_id))::INT
           AS place,
       prediction_id, latency_ms,
       row_number() OVER (ORDER BY latency_ms DESC, prediction_id) <= 3 AS overall_top
FROM (SELECT DISTINCT model, ts::DATE AS log_date, prediction_id, latency_ms FROM prediction_logs)
WHERE NOT isnan(latency_ms)
QUALIFY place <= 3
