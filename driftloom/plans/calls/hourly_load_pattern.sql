WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS h
    FROM prediction_logs
)
SELECT h AS hour_start, count(ts) AS n_calls,
       year(h)::INT AS year, month(h)::INT AS month, day(h)::INT AS day, hour(h)::INT AS hour,
       dayname(h) AS weekday, isodow(h) >= 6 AS is_weekend,
       avg(count(ts)) OVER (PARTITION BY isodow(h) >= 6) AS day_type_mean
FROM calendar LEFT JOIN prediction_logs ON date_trunc('hour', ts) = h
GROUP BY h
