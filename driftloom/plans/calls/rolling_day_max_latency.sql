SELECT prediction_id, model, ts, max(if(isnan(latency_ms), NULL, latency_ms)) OVER (
           PARTITION BY model ORDER BY epoch_us(ts)
           RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS max_latency_24h
FROM (SELECT DISTINCT prediction_id, model, ts, latency_ms FROM prediction_logs)
