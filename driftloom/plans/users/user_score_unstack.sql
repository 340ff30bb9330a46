WITH calls AS (
    SELECT DISTINCT prediction_id, user_id, model, pred_score
    FROM prediction_logs WHERE user_id IS NOT NULL AND NOT isnan(pred_score)
), users AS (
    SELECT user_id, avg(pred_score) AS mean_score_all, count(*) AS n_calls_all
    FROM calls GROUP BY user_id
), cells AS (
    SELECT user_id, model, avg(pred_score) AS mean_score, count(*) AS n FROM calls GROUP BY ALL
)
SELECT user_id, list(mean_score ORDER BY model) AS mean_scores,
       list(coalesce(n, 0) ORDER BY model) AS n_calls, mean_score_all, n_calls_all
FROM (FROM users, (SELECT DISTINCT model FROM calls)) LEFT JOIN cells USING (user_id, model)
GROUP BY ALL
