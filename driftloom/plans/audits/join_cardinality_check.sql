WITH keys AS (
    SELECT 'user_profiles' AS source, 'user' AS kind, user_id::VARCHAR AS k FROM user_profiles
    UNION ALL SELECT 'user_events', 'user', user_id FROM user_events
    UNION ALL SELECT 'prediction_logs', 'user', user_id FROM prediction_logs
    UNION ALL SELECT 'model_registry', 'model', model_id FROM model_registry
    UNION ALL SELECT 'prediction_logs', 'model', model FROM prediction_logs
    UNION ALL SELECT 'prediction_logs', 'call', prediction_id FROM prediction_logs
    UNION ALL SELECT 'label_feedback', 'call', prediction_id FROM label_feedback
), joins (left_table, right_table, kind) AS (
    VALUES ('user_profiles', 'user_events', 'user'), ('user_events', 'prediction_logs', 'user'),
           ('model_registry', 'prediction_logs', 'model'),
           ('prediction_logs', 'label_feedback', 'call')
), counts AS (
    SELECT left_table, right_table, count(*) FILTER (source = left_table) AS l,
           count(*) FILTER (source = right_table) AS r
    FROM joins LEFT JOIN keys USING (kind) GROUP BY left_table, right_table, k
)
SELECT left_table, right_table, max(l) AS max_left_rows, max(r) AS max_right_rows,
       if(max(l) > 1, 'many', '1') || ':' || if(max(r) > 1, 'many', '1') AS cardinality,
       sum(l * r)::BIGINT AS inner_rows,
       sum(if(r = 0, l, 0))::BIGINT AS left_only_rows,
       sum(if(l = 0, r, 0))::BIGINT AS right_only_rows
FROM counts GROUP BY left_table, right_table
