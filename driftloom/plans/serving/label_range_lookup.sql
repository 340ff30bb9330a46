WITH reports AS (
    SELECT report_id, model, if(isnan(latency_ms), NULL, latency_ms) AS latency_ms,
           if(isnan(accuracy), NULL, accuracy) AS accuracy
    FROM serving_stats
)
SELECT 'list' AS selector, * FROM reports WHERE model IN ('birch', 'oak', 'walnut')
UNION ALL
SELECT 'range', * FROM reports WHERE model >= 'cedar' AND model <= 'fir'
