WITH newest AS (
    SELECT * FROM label_feedback WHERE true_label IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY prediction_id ORDER BY labeled_at DESC, feedback_id DESC) = 1
)
SELECT DISTINCT prediction_id, model, ts, pred_label,
       coalesce(f.true_label, p.true_label) AS true_label, labeled_at,
       CASE WHEN f.true_label IS NOT NULL THEN 'feedback' WHEN p.true_label IS NOT NULL THEN 'log'
            ELSE 'pending' END AS label_source
FROM prediction_logs p LEFT JOIN newest f USING (prediction_id)
