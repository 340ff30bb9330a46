WITH calendar AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM prediction_logs
), periods AS (
    SELECT d, unnest(['week', 'month', 'quarter', 'year']) AS period_kind,
           unnest([date_trunc('week', d)::DATE + 6, last_day(d),
                   last_day(make_date(year(d), 3 * quarter(d), 1)), make_date(year(d), 12, 31)])
               AS period_end
    FROM calendar
)
SELECT period_kind, period_end,
       coalesce(sum(errors), 0)::BIGINT AS total_errors, count(errors) AS total_requests,
       avg(errors) AS error_rate, avg(if(isnan(latency_ms), NULL, latency_ms)) AS mean_latency
FROM periods LEFT JOIN prediction_logs ON ts::DATE = d
GROUP BY period_kind, period_end
