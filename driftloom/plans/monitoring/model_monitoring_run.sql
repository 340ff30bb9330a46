WITH counts AS (
    SELECT model, ts::DATE AS log_date,
           avg((pred_label = true_label)::INT)
               FILTER (pred_label IN (0, 1) AND true_label IN (0, 1)) AS accuracy,
           2 * count(*) FILTER (pred_label = 1 AND true_label = 1) AS hits,
           sum(pred_label + true_label) FILTER (pred_label IN (0, 1) AND true_label IN (0, 1))
               AS ones,
           quantile_cont(if(isnan(latency_ms), NULL, latency_ms), 0.95) AS p95_latency
    FROM prediction_logs GROUP BY ALL
), days AS (
    SELECT *, coalesce(hits / nullif(ones, 0), 0) AS f1,
           row_number() OVER (PARTITION BY model ORDER BY log_date) <= 30 AS early
    FROM counts
)
SELECT model, log_date, accuracy, f1, p95_latency,
       CASE WHEN count(accuracy) OVER w >= 3 THEN avg(accuracy) OVER w END AS accuracy_7d,
       CASE WHEN count(f1) OVER w >= 3 THEN avg(f1) OVER w END AS f1_7d,
       CASE WHEN count(p95_latency) OVER w = 7 THEN avg(p95_latency) OVER w END AS p95_latency_7d,
       avg(accuracy) FILTER (early) OVER m - 2 * stddev_samp(accuracy) FILTER (early) OVER m
           AS acc_threshold,
       1.5 * avg(p95_latency) FILTER (early) OVER m AS latency_threshold,
       coalesce(accuracy_7d < acc_threshold - 1e-12, false) AS acc_alert,
       coalesce(p95_latency_7d > latency_threshold, false) AS latency_alert
FROM days
WINDOW m AS (PARTITION BY model), w AS (PARTITION BY model ORDER BY log_date ROWS 6 PRECEDING)
