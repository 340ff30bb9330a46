WITH days AS (
    SELECT feed, load_date, count(*) AS n,
           (6 * count(*) - count(if(isnan(age), NULL, age)) - count(if(isnan(income), NULL, income))
            - count(credit_score) - count(if(isnan(loan_amount), NULL, loan_amount))
                - count(approved)
            - count(category)) / (6 * count(*)) AS null_rate
    FROM loan_records GROUP BY ALL
), calendar AS (
    SELECT feed,
           unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM days GROUP BY feed
), log AS (
    SELECT feed, load_date, coalesce(n, 0) AS produced, null_rate,
           median(coalesce(n, 0)) OVER (PARTITION BY feed) / 2 AS low
    FROM calendar LEFT JOIN days USING (feed, load_date)
)
SELECT feed, load_date, 'LOW_VOLUME' AS alert, produced::DOUBLE AS observed, low AS threshold
FROM log WHERE produced < low
UNION ALL
SELECT feed, load_date, 'HIGH_NULL_RATE', null_rate, 0.1 FROM log WHERE null_rate > 0.1
UNION ALL
SELECT feed, max(load_date), 'STALE_DATA', DATE '2024-01-31' - max(load_date), 1
FROM log GROUP BY feed HAVING DATE '2024-01-31' - max(load_date) > 1
