SELECT event_id, user_id, row_number() OVER w AS purchase_no, amount,
       sum(amount) OVER w AS cumulative_spend,
       (amount + lag(amount, 1) OVER w + lag(amount, 2) OVER w) / 3 AS mean_last_3
FROM (SELECT DISTINCT * FROM user_events)
WHERE event = 'purchase' AND user_id IS NOT NULL AND NOT isnan(amount)
WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
