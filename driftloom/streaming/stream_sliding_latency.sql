SELECT model, window_start, window_start + 6 AS window_end, count(*) AS n_predictions,
       coalesce(sum(errors), 0)::BIGINT AS total_errors,
       avg(if(isnan(latency_ms), NULL, latency_ms)) AS mean_latency,
       max(if(isnan(latency_ms), NULL, latency_ms)) AS max_latency
FROM (SELECT *, ts::DATE - unnest(range(7))::INT AS window_start FROM prediction_logs)
GROUP BY model, window_start
