WITH days AS (
    SELECT model, ts::DATE AS d, avg(accuracy) AS x FROM serving_stats
    WHERE model IS NOT NULL AND NOT isnan(accuracy) GROUP BY ALL
), series AS (
    SELECT *, row_number() OVER w AS i, avg(x) OVER (w ROWS 6 PRECEDING) AS rolling
    FROM days WINDOW w AS (PARTITION BY model ORDER BY d)
), bands AS (
    SELECT model, avg(x) AS baseline_mean, stddev_samp(x) AS baseline_std,
           avg(x) - 2 * stddev_samp(x) AS threshold
    FROM series WHERE i <= 30 GROUP BY model
), alerts AS (
    SELECT *, CASE WHEN i > 6 AND rolling < threshold - 1e-12 THEN d END AS alert
    FROM series JOIN bands USING (model)
)
SELECT model, count(*) AS n_days, baseline_mean, baseline_std, threshold,
       count(alert) AS n_alert_days, min(alert) AS first_alert, max(alert) AS last_alert
FROM alerts GROUP BY ALL
