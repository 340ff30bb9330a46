SELECT DISTINCT feedback_id, prediction_id, model, ts, labeled_at, pred_label, f.true_label,
       pred_label = f.true_label AS is_correct
FROM label_feedback f JOIN prediction_logs USING (prediction_id)
WHERE f.true_label IN (0, 1)
