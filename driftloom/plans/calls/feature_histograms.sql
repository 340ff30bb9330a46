WITH cells AS (
    FROM (SELECT unnest(['feature_age', 'feature_income', 'pred_score', 'latency_ms']) AS feature,
                 unnest([feature_age, feature_income, pred_score, latency_ms]) AS x
          FROM prediction_logs)
    WHERE NOT isnan(x)
), ranges AS (
    SELECT feature, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS pad,
           min(x) - pad AS lo, max(x) + pad AS hi, unnest(range(10))::INT AS bin_no
    FROM cells GROUP BY feature
), bins AS (
    SELECT feature, bin_no, lo + bin_no * ((hi - lo) / 10) AS lower_edge,
           CASE WHEN bin_no = 9 THEN hi ELSE lo + (bin_no + 1) * ((hi - lo) / 10) END AS upper_edge
    FROM ranges
)
SELECT feature, bin_no, lower_edge, upper_edge,
       count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin_no = 9)) AS n
FROM bins JOIN cells USING (feature) GROUP BY ALL
