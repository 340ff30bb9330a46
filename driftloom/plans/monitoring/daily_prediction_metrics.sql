WITH days AS (
    SELECT ts::DATE AS log_date, count(*) AS n_predictions,
           count(*) FILTER (pred_label = 1 AND true_label = 1) AS tp,
           count(*) FILTER (pred_label = 1 AND true_label = 0) AS fp,
           count(*) FILTER (pred_label = 0 AND true_label = 0) AS tn,
           count(*) FILTER (pred_label = 0 AND true_label = 1) AS fn,
           avg(if(isnan(pred_score), NULL, pred_score)) AS mean_pred_score,
           avg(pred_label) AS positive_rate,
           quantile_cont(if(isnan(latency_ms), NULL, latency_ms), [0.5, 0.95, 0.99]) AS q
    FROM prediction_logs GROUP BY 1
)
SELECT log_date, n_predictions, tp + fp + tn + fn AS n_labeled,
       (tp + tn) / nullif(n_labeled, 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
       mean_pred_score, positive_rate, q[1] AS p50_latency, q[2] AS p95_latency, q[3] AS p99_latency
FROM days
