WITH cells AS (
    SELECT ts, date_trunc('week', ts)::DATE + 6 AS week_end,
           unnest(['feature_age', 'feature_income', 'pred_score']) AS feature,
           nullif(unnest([feature_age, feature_income, pred_score]), 'NaN') AS x
    FROM prediction_logs
), baseline AS (
    SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) - 1 AS i
    FROM cells WHERE ts < '2024-01-31' AND x IS NOT NULL
), deciles AS (
    SELECT feature, unnest(range(11)) * max(i) AS tenths FROM baseline GROUP BY feature
), edges AS (
    SELECT DISTINCT d.feature, a.x + (b.x - a.x) * (tenths % 10 / 10) AS lo
    FROM deciles d
    JOIN baseline a ON a.feature = d.feature AND a.i = tenths // 10
    JOIN baseline b ON b.feature = d.feature AND b.i = (tenths + 9) // 10
), bins AS (
    SELECT feature, lo, lead(lo) OVER (PARTITION BY feature ORDER BY lo) AS hi,
           max(lo) OVER (PARTITION BY feature) AS top
    FROM edges
), expected AS (
    SELECT feature, lo, hi, top,
           count(*) FILTER (x >= lo AND (x < hi OR x = hi AND hi = top)) / count(*) + 1e-6 AS r
    FROM bins JOIN baseline USING (feature) GROUP BY ALL
), found AS (
    SELECT week_end, feature, lo, r, count(x) AS n_values,
           count(*) FILTER (x >= lo AND (x < hi OR x = hi AND hi = top)) / nullif(count(x), 0)
               + 1e-6 AS c
    FROM cells LEFT JOIN expected USING (feature)
    WHERE week_end >= '2024-02-01' GROUP BY ALL HAVING count(*) >= 100
)
SELECT week_end, feature, n_values, sum((c - r) * ln(c / r)) AS psi,
       CASE WHEN psi < 0.1 THEN 'OK' WHEN psi < 0.2 THEN 'WARNING' WHEN psi >= 0.2 THEN 'DRIFT' END
           AS status
FROM found GROUP BY week_end, feature, n_values
