WITH reports AS (
    SELECT report_id, replica_id, ts, if(isnan(latency_ms), NULL, latency_ms) AS x,
           CASE WHEN NOT isnan(latency_ms) THEN epoch_us(ts) END AS t
    FROM serving_stats
), neighbours AS (
    SELECT *, last_value(x IGNORE NULLS) OVER past AS x0,
           last_value(t IGNORE NULLS) OVER past AS t0,
           first_value(x IGNORE NULLS) OVER ahead AS x1,
           first_value(t IGNORE NULLS) OVER ahead AS t1
    FROM reports
    WINDOW past AS (PARTITION BY replica_id ORDER BY ts, report_id),
           ahead AS (PARTITION BY replica_id ORDER BY ts, report_id
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT report_id, replica_id, ts, x AS latency_ms, x0 AS forward_filled, x1 AS backward_filled,
       CASE WHEN t1 > t0 THEN x0 + (x1 - x0) * (epoch_us(ts) - t0) / (t1 - t0) ELSE x0 END
           AS interpolated
FROM neighbours
