WITH activity AS (
    SELECT user_id, count(event) AS n_events, count(*) FILTER (event = 'purchase') AS n_purchases,
           sum(if(isnan(amount), NULL, amount)) AS total_spend
    FROM (SELECT DISTINCT * FROM user_events) GROUP BY user_id
), latest AS (
    SELECT user_id, pred_score FROM prediction_logs WHERE NOT isnan(pred_score)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, prediction_id DESC) = 1
)
SELECT user_id, name, city, tier,
       coalesce(n_events, 0) AS n_events, coalesce(n_purchases, 0) AS n_purchases,
       coalesce(total_spend, 0) AS total_spend, pred_score AS latest_pred_score
FROM (SELECT DISTINCT user_id, name, city, tier FROM user_profiles)
LEFT JOIN activity USING (user_id)
LEFT JOIN latest USING (user_id)
