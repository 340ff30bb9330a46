WITH calendar AS (
    SELECT replica_id,
           unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE
               AS report_date
    FROM serving_stats GROUP BY replica_id
), days AS (
    SELECT c.replica_id, report_date, coalesce(sum(error_count), 0)::BIGINT AS daily_errors
    FROM calendar c
    LEFT JOIN serving_stats s ON s.replica_id = c.replica_id AND s.ts::DATE = report_date
    GROUP BY ALL
)
SELECT *, (report_date - coalesce(max(report_date) FILTER (daily_errors > 2) OVER w,
                                  min(report_date) OVER w - 1))::INT AS days_since
FROM days WINDOW w AS (PARTITION BY replica_id ORDER BY report_date)
