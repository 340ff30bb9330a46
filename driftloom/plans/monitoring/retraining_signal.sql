WITH days AS (
    SELECT model, count(*) AS volume, avg(pred_label) AS positive_rate,
           avg((pred_label = true_label)::INT)
               FILTER (pred_label IN (0, 1) AND true_label IN (0, 1)) AS accuracy,
           quantile_cont(if(isnan(latency_ms), NULL, latency_ms), 0.95) AS p95,
           row_number() OVER (PARTITION BY model ORDER BY ts::DATE) <= 30 AS early,
           row_number() OVER (PARTITION BY model ORDER BY ts::DATE DESC) <= 7 AS recent
    FROM prediction_logs GROUP BY model, ts::DATE
), measures AS (
    SELECT model,
           avg(accuracy) FILTER (early) - avg(accuracy) FILTER (recent) AS acc_drop,
           avg(p95) FILTER (recent) / nullif(avg(p95) FILTER (early), 0) - 1 AS latency_increase,
           abs(avg(positive_rate) FILTER (recent) - 0.65) AS positive_shift,
           abs(avg(volume) FILTER (recent) - avg(volume)) / avg(volume) AS volume_change,
           [(acc_drop > 0.03) IS TRUE, (latency_increase > 0.2) IS TRUE,
            (positive_shift > 0.1) IS TRUE, (volume_change > 0.3) IS TRUE] AS fired
    FROM days GROUP BY model
)
SELECT * EXCLUDE (fired),
       coalesce(list_sum(list_where([40, 20, 30, 10], fired)), 0)::INT AS score,
       list_where(['acc_drop', 'latency_increase', 'positive_shift', 'volume_change'], fired)
           AS reasons,
       CASE WHEN score >= 50 THEN 'RETRAIN' WHEN score >= 25 THEN 'MONITOR' ELSE 'OK' END
           AS recommendation
FROM measures
