WITH users AS (
    SELECT DISTINCT user_id, coalesce(tier, 'UNKNOWN') AS tier,
           EXISTS (FROM prediction_logs p WHERE p.user_id = u.user_id AND NOT isnan(pred_score))
               AS scored
    FROM user_profiles u
)
SELECT tier, count(*) AS n_users, count(*) FILTER (scored) AS n_with_prediction,
       count(*) FILTER (NOT scored) AS n_without_prediction,
       100 * count(*) FILTER (scored) / count(*) AS coverage_pct
FROM users GROUP BY tier
