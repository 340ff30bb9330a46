WITH samples AS (
    SELECT model, true_label, pred_label, sample_id FROM class_predictions
    WHERE true_label IS NOT NULL AND pred_label IS NOT NULL
), classes AS (
    SELECT model, true_label, count(*) AS n_true,
           avg((true_label = pred_label)::INT) AS class_accuracy
    FROM samples GROUP BY ALL
)
SELECT model, true_label, pred_label, count(sample_id) AS n, n_true, class_accuracy
FROM classes
JOIN (SELECT DISTINCT model, pred_label FROM samples) USING (model)
LEFT JOIN samples USING (model, true_label, pred_label)
GROUP BY ALL
