SELECT lower(event) AS event, count(DISTINCT event_id) AS n,
       count(DISTINCT event_id) / sum(count(DISTINCT event_id)) OVER () AS share
FROM user_events WHERE event IS NOT NULL GROUP BY 1
