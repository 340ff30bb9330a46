SELECT user_id,
       round_even(100 * coalesce(sum(amount) FILTER (NOT isnan(amount)), 0), 0) / 100 AS net_spend
FROM (SELECT DISTINCT * FROM user_events)
WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY net_spend DESC, user_id LIMIT 10
