WITH calls AS (
    SELECT ts::DATE AS log_date, if(isnan(latency_ms), NULL, latency_ms) AS x FROM prediction_logs
), calendar AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM calls
), days AS (
    SELECT log_date, count(x) AS n_values, avg(x) AS mean_latency, max(x) AS max_latency,
           quantile_cont(x, 0.95) AS p95_latency
    FROM calendar LEFT JOIN calls USING (log_date) GROUP BY log_date
)
SELECT *, p95_latency IS NOT NULL
          AND row_number() OVER (ORDER BY p95_latency DESC NULLS LAST, log_date) = 1 AS is_worst_day
FROM days
