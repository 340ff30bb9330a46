SELECT prediction_id, c.user_id, c.ts,
       count(event) AS n_events,
       count(event) FILTER (e.ts > c.ts - INTERVAL 168 HOURS) AS n_events_7d,
       count(*) FILTER (event = 'purchase') AS n_purchases,
       coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS total_spend,
       ((epoch_us(c.ts) - epoch_us(max(e.ts) FILTER (event = 'purchase'))) // 86400000000)::INT
           AS days_since_purchase
FROM (SELECT DISTINCT prediction_id, user_id, ts FROM prediction_logs) c
LEFT JOIN (SELECT DISTINCT * FROM user_events) e ON e.user_id = c.user_id AND e.ts < c.ts
GROUP BY prediction_id, c.user_id, c.ts
