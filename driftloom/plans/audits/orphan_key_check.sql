WITH orphans AS (
    SELECT 'prediction_logs' AS child_table, 'user_id' AS child_column,
           user_id::VARCHAR AS orphan_value
    FROM prediction_logs ANTI JOIN user_profiles USING (user_id)
    UNION ALL
    SELECT 'user_events', 'user_id', user_id FROM user_events
    ANTI JOIN user_profiles USING (user_id)
    UNION ALL
    SELECT 'loan_records', 'user_id', user_id
    FROM loan_records ANTI JOIN user_profiles USING (user_id)
    UNION ALL
    SELECT 'prediction_logs', 'model', model
    FROM prediction_logs ANTI JOIN model_registry ON model = model_id
    UNION ALL
    SELECT 'label_feedback', 'prediction_id', prediction_id
    FROM label_feedback ANTI JOIN prediction_logs USING (prediction_id)
)
SELECT *, count(*) AS n_rows FROM orphans WHERE orphan_value IS NOT NULL GROUP BY ALL
