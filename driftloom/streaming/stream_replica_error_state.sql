WITH days AS (
    SELECT replica_id, ts::DATE AS d, sum(error_count) > 2 AS high FROM serving_stats GROUP BY 1, 2
)
SELECT replica_id, min(d) AS first_date, max(d) AS last_date, count(*) FILTER (high) AS n_high_days,
       max(d) FILTER (high) AS last_high_date,
       coalesce(last_date - last_high_date, last_date - first_date + 1)::INT AS days_since
FROM days GROUP BY replica_id
