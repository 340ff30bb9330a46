WITH incomes AS (
    SELECT feed, income AS x FROM loan_records WHERE NOT isnan(income)
), training AS (
    SELECT x, row_number() OVER (ORDER BY x) AS i, count(*) OVER () AS n
    FROM incomes WHERE feed = 'training'
), deciles AS (
    SELECT DISTINCT n, unnest(range(11)) * (n - 1) AS tenths FROM (SELECT DISTINCT n FROM training)
), edges AS (
    SELECT DISTINCT a.x + (b.x - a.x) * (tenths % 10 / 10) AS lo
    FROM deciles
    JOIN training a ON a.i = tenths // 10 + 1
    JOIN training b ON b.i = (tenths + 9) // 10 + 1
), bins AS (
    SELECT lo, lead(lo) OVER (ORDER BY lo) AS hi, max(lo) OVER () AS top FROM edges
), shares AS (
    SELECT feed, lo, count(*) AS m,
           count(*) FILTER (x >= lo AND (x < hi OR x = hi AND hi = top)) / count(*) + 1e-6 AS share
    FROM incomes, bins GROUP BY feed, lo
), stability AS (
    SELECT c.feed, c.m, sum((c.share - r.share) * ln(c.share / r.share)) AS psi
    FROM shares c JOIN shares r ON r.lo = c.lo AND r.feed = 'training'
    WHERE c.feed <> 'training' GROUP BY ALL
), steps AS (
    SELECT feed, x AS lo, lead(x) OVER w AS hi, sum(count(*)) OVER w AS k
    FROM incomes GROUP BY feed, x WINDOW w AS (PARTITION BY feed ORDER BY x)
), probes AS (
    SELECT * FROM stability, training
)
SELECT p.feed, m AS n_current, psi,
       max(abs(i / n - CASE WHEN k IS NULL THEN 0 WHEN k = m THEN 1
                            ELSE (k + (x - lo) / (hi - lo)) / m END)) AS ks,
       CASE WHEN psi < 0.1 THEN 'OK' WHEN psi < 0.2 THEN 'WARNING' ELSE 'DRIFT' END AS status
FROM probes p ASOF LEFT JOIN steps s ON s.feed = p.feed AND s.lo <= p.x
GROUP BY p.feed, m, psi
