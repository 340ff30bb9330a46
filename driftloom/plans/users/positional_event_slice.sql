SELECT event_id, row_number() OVER (ORDER BY ts, event_id) - 1 AS row_position,
       -row_number() OVER (ORDER BY ts DESC, event_id DESC) AS position_from_end,
       user_id, ts, event
FROM (SELECT DISTINCT * FROM user_events)
QUALIFY row_position % 3 = 1
