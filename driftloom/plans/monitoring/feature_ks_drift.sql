WITH cells AS (
    SELECT model, (ts < '2024-01-31')::INT AS early,
           unnest(['feature_age', 'feature_income', 'pred_score']) AS feature,
           unnest([feature_age, feature_income, pred_score]) AS x
    FROM prediction_logs
), steps AS (
    SELECT model, feature,
           (sum(early) OVER whole)::BIGINT AS n_baseline,
           (sum(1 - early) OVER whole)::BIGINT AS n_current,
           sum(early) OVER (whole ORDER BY x) AS a,
           sum(1 - early) OVER (whole ORDER BY x) AS b
    FROM cells WHERE NOT isnan(x) WINDOW whole AS (PARTITION BY model, feature)
)
SELECT model, feature, n_baseline, n_current, max(abs(a / n_baseline - b / n_current)) AS ks
FROM steps WHERE n_baseline > 0 AND n_current > 0 GROUP BY ALL
