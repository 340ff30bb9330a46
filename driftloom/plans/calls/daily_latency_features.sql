WITH observed AS (
    SELECT model, ts::DATE AS log_date, avg(if(isnan(latency_ms), NULL, latency_ms)) AS latency
    FROM prediction_logs GROUP BY ALL
), calendar AS (
    SELECT model,
           unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM observed GROUP BY model
)
SELECT model, log_date, latency,
       avg(latency) OVER (w ROWS 6 PRECEDING) AS ma_7d,
       avg(latency) OVER (w ROWS 29 PRECEDING) AS ma_30d,
       stddev_samp(latency) OVER (w ROWS 6 PRECEDING) AS std_7d,
       avg(latency) OVER w AS expanding_mean,
       lag(latency, 1) OVER w AS lag_1d,
       lag(latency, 7) OVER w AS lag_7d,
       latency - lag_1d AS delta_1d,
       100 * delta_1d / nullif(lag_1d, 0) AS pct_change
FROM calendar LEFT JOIN observed USING (model, log_date)
WINDOW w AS (PARTITION BY model ORDER BY log_date)
