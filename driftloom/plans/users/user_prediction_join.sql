SELECT coalesce(u.user_id, p.user_id) AS user_id, name, tier, prediction_id, model,
       if(isnan(pred_score), NULL, pred_score) AS pred_score,
       CASE WHEN prediction_id IS NULL THEN 'left_only' WHEN u.user_id IS NULL THEN 'right_only'
            ELSE 'both' END AS match_kind
FROM (SELECT DISTINCT user_id, name, tier FROM user_profiles) u
FULL JOIN (SELECT DISTINCT * FROM prediction_logs) p ON p.user_id = u.user_id
