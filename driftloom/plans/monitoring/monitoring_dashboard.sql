WITH counts AS (
    SELECT model, ts::DATE AS d,
           count(*) FILTER (pred_label = 1 AND true_label = 1) AS tp,
           count(*) FILTER (pred_label = 1 AND true_label = 0) AS fp,
           count(*) FILTER (pred_label = 0 AND true_label = 0) AS tn,
           count(*) FILTER (pred_label = 0 AND true_label = 1) AS fn,
           quantile_cont(if(isnan(latency_ms), NULL, latency_ms), [0.5, 0.95, 0.99]) AS q
    FROM prediction_logs GROUP BY ALL
), days AS (
    SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS acc,
           row_number() OVER (PARTITION BY model ORDER BY d) <= 30 AS early,
           row_number() OVER (PARTITION BY model ORDER BY d DESC) AS back
    FROM counts
)
SELECT
    model,
    avg(acc) FILTER (back <= 7) AS accuracy,
    avg(coalesce(tp / nullif(tp + fp, 0), 0)) FILTER (back <= 7) AS "precision",
    avg(coalesce(tp / nullif(tp + fn, 0), 0)) FILTER (back <= 7) AS recall,
    avg(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)) FILTER (back <= 7) AS f1,
    avg(q[1]) FILTER (back <= 7) AS p50_latency,
    avg(q[2]) FILTER (back <= 7) AS p95_latency,
    avg(q[3]) FILTER (back <= 7) AS p99_latency,
    list(acc ORDER BY d) FILTER (back <= 30) AS accuracy_trend,
    list(strftime(d, '%m-%d') ORDER BY d) FILTER (back <= 30) AS trend_days,
    list_filter([
        CASE WHEN count(acc) FILTER (back <= 7) >= 3
              AND accuracy < avg(acc) FILTER (early) - 2 * stddev_samp(acc) FILTER (early) - 1e-12
             THEN 'ACCURACY_DEGRADATION' END,
        CASE WHEN count(q[2]) FILTER (back <= 7) = 7
            AND p95_latency > 1.5 * avg(q[2]) FILTER (early)
             THEN 'HIGH_LATENCY' END], lambda alert: alert IS NOT NULL) AS active_alerts
FROM days GROUP BY model
