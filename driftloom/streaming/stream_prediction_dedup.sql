SELECT DISTINCT * REPLACE (
    if(isnan(pred_score), NULL, pred_score) AS pred_score,
    if(isnan(latency_ms), NULL, latency_ms) AS latency_ms,
    if(isnan(feature_age), NULL, feature_age) AS feature_age,
    if(isnan(feature_income), NULL, feature_income) AS feature_income)
FROM prediction_logs
