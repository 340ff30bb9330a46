WITH cells AS (
    FROM (SELECT ts::DATE AS log_date,
                 unnest(['feature_age', 'feature_income', 'pred_score']) AS feature,
                 unnest([feature_age, feature_income, pred_score]) AS x
          FROM prediction_logs)
    WHERE NOT isnan(x)
), baseline AS (
    SELECT feature, avg(x) AS baseline_mean, stddev_pop(x) AS baseline_std
    FROM cells WHERE log_date < '2024-01-31' GROUP BY feature
)
SELECT log_date, feature, baseline_mean, baseline_std,
       avg(x) AS current_mean, stddev_pop(x) AS current_std,
       abs(current_mean - baseline_mean) / nullif(baseline_std, 0) AS shift,
       coalesce(shift > 0.5, false) AS alert
FROM cells LEFT JOIN baseline USING (feature)
WHERE log_date >= '2024-01-31' GROUP BY log_date, feature, baseline_mean, baseline_std
