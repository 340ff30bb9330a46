WITH latest AS (
    SELECT model, user_id, pred_score FROM prediction_logs WHERE NOT isnan(pred_score)
    QUALIFY row_number() OVER (PARTITION BY model, user_id ORDER BY ts DESC, prediction_id DESC) = 1
)
SELECT user_id, a.pred_score AS pred_score_a, b.pred_score AS pred_score_b,
       CASE WHEN a.pred_score >= b.pred_score THEN 'a' ELSE 'b' END AS winner
FROM latest a JOIN latest b USING (user_id)
WHERE a.model = 'alder' AND b.model = 'birch'
