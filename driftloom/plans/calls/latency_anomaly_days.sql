WITH days AS (
    SELECT model, ts::DATE AS log_date, avg(latency_ms) AS latency
    FROM prediction_logs WHERE NOT isnan(latency_ms) GROUP BY ALL
)
SELECT *, avg(latency) OVER w AS rolling_mean, stddev_samp(latency) OVER w AS rolling_std
FROM days
WINDOW w AS (PARTITION BY model ORDER BY log_date RANGE INTERVAL 6 DAY PRECEDING)
QUALIFY count(*) OVER w >= 3 AND latency > rolling_mean + 2 * rolling_std + 1e-12
