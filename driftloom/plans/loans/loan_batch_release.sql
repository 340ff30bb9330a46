WITH records AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(income), NULL, income) AS income)
    FROM loan_records
), training AS (
    SELECT income AS x, row_number() OVER (ORDER BY income) AS i, count(*) OVER () AS n
    FROM records WHERE feed = 'training' AND income IS NOT NULL
), deciles AS (
    SELECT DISTINCT unnest(range(11)) * (n - 1) AS tenths FROM (SELECT DISTINCT n FROM training)
), edges AS (
    SELECT DISTINCT a.x + (b.x - a.x) * (tenths % 10 / 10) AS lo
    FROM deciles
    JOIN training a ON a.i = tenths // 10 + 1
    JOIN training b ON b.i = (tenths + 9) // 10 + 1
), bins AS (
    SELECT lo, hi, top, avg((x >= lo AND (x < hi OR x = hi AND hi = top))::INT) + 1e-6 AS r
    FROM (SELECT lo, lead(lo) OVER (ORDER BY lo) AS hi, max(lo) OVER () AS top FROM edges), training
    GROUP BY ALL
), shares AS (
    SELECT feed, load_date, lo, r,
           avg((income >= lo AND (income < hi OR income = hi AND hi = top))::INT) + 1e-6 AS c
    FROM records, bins WHERE income IS NOT NULL GROUP BY ALL
), stability AS (
    SELECT feed, load_date, coalesce(sum((c - r) * ln(c / r)), 0) AS psi FROM shares GROUP BY ALL
), batches AS (
    SELECT feed, load_date, count(*) AS n_rows,
           count(*) FILTER (user_id NOT NULL
                            AND user_id NOT IN (SELECT user_id FROM user_profiles)) AS n_orphans,
           least(count(age), count(credit_score), count(approved)) < count(*)
           OR 10 * least(count(income), count(category)) < 9 * count(*)
           OR bool_or(age NOT BETWEEN 0 AND 120 OR income NOT BETWEEN 0 AND 1000000
                      OR credit_score NOT BETWEEN 300 AND 850 OR approved NOT IN (0, 1)
                      OR category NOT IN ('A', 'B', 'C', 'UNKNOWN')) AS is_bad
    FROM records GROUP BY feed, load_date
), calendar AS (
    SELECT feed,
           unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM batches GROUP BY feed
), volumes AS (
    SELECT feed, median(coalesce(n_rows, 0)) AS usual
    FROM calendar LEFT JOIN batches USING (feed, load_date) GROUP BY feed
), judged AS (
    SELECT feed, load_date, n_rows, psi,
           if(is_bad, ['BAD_VALUES'], []) || if(psi >= 0.2, ['DRIFT'], [])
           || if(n_rows < usual / 2, ['LOW_VOLUME'], []) AS problems,
           n_orphans
    FROM batches JOIN volumes USING (feed) LEFT JOIN stability USING (feed, load_date)
)
SELECT *, if(len(problems) > 0, 0, n_rows - n_orphans) AS n_published FROM judged
