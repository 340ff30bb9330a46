WITH scores AS (
    SELECT ts::DATE AS log_date, pred_score AS x FROM prediction_logs WHERE NOT isnan(pred_score)
), baseline AS (
    SELECT x, row_number() OVER (ORDER BY x) - 1 AS i FROM scores WHERE log_date < '2024-01-31'
), edges AS (
    SELECT DISTINCT a.x + (b.x - a.x) * (tenths % 10 / 10) AS lo
    FROM (SELECT unnest(range(11)) * max(i) AS tenths FROM baseline)
    JOIN baseline a ON a.i = tenths // 10
    JOIN baseline b ON b.i = (tenths + 9) // 10
), expected AS (
    SELECT lo, hi, top,
           count(*) FILTER (x >= lo AND (x < hi OR x = hi AND hi = top)) / count(*) + 1e-6 AS r
    FROM (SELECT lo, lead(lo) OVER (ORDER BY lo) AS hi, max(lo) OVER () AS top FROM edges), baseline
    GROUP BY ALL
), found AS (
    SELECT log_date, lo, r, count(*) AS n_values,
           count(*) FILTER (x >= lo AND (x < hi OR x = hi AND hi = top)) / count(*) + 1e-6 AS c
    FROM scores LEFT JOIN expected ON true WHERE log_date >= '2024-01-31' GROUP BY ALL
)
SELECT log_date, n_values, sum((c - r) * ln(c / r)) AS psi,
       CASE WHEN psi < 0.1 THEN 'OK' WHEN psi < 0.2 THEN 'WARNING' WHEN psi >= 0.2 THEN 'DRIFT' END
           AS status
FROM found GROUP BY log_date, n_values
