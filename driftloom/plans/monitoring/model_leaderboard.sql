WITH board AS (
    SELECT model_id, version, deployed,
           if(isnan(r.accuracy), NULL, r.accuracy) AS declared_accuracy,
           count(prediction_id) AS n_predictions,
           avg((pred_label = true_label)::INT)
               FILTER (pred_label IN (0, 1) AND true_label IN (0, 1)) AS observed_accuracy,
           avg(if(isnan(p.latency_ms), NULL, p.latency_ms)) AS mean_latency,
           0.7 * observed_accuracy + 0.3 / nullif(mean_latency, 0) AS score
    FROM model_registry r LEFT JOIN prediction_logs p ON model = model_id
    GROUP BY model_id, version, deployed, r.accuracy
)
SELECT *, coalesce(mean_latency < 100, false) AS is_fast,
       (row_number() OVER (ORDER BY score DESC NULLS LAST, model_id))::INT AS place
FROM board
