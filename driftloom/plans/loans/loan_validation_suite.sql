WITH records AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(income), NULL, income) AS income)
    FROM loan_records
), checks AS (
    SELECT feed, load_date, unnest([
        ('age', 'not_nullable', age IS NULL, NULL),
        ('age', 'below_min', age < 0, NULL),
        ('age', 'above_max', age > 120, NULL),
        ('income', 'null_share', income IS NULL, NULL),
        ('income', 'below_min', income < 0, NULL),
        ('income', 'above_max', income > 1000000, NULL),
        ('credit_score', 'not_nullable', credit_score IS NULL, NULL),
        ('credit_score', 'below_min', credit_score < 300, NULL),
        ('credit_score', 'above_max', credit_score > 850, NULL),
        ('approved', 'not_nullable', approved IS NULL, NULL),
        ('approved', 'not_allowed', approved NOT IN (0, 1), approved::VARCHAR),
        ('category', 'null_share', category IS NULL, NULL),
        ('category', 'not_allowed', category NOT IN ('A', 'B', 'C', 'UNKNOWN'), category)]) AS c
    FROM records
), broken AS (
    SELECT feed, load_date, c[1] AS column_name, c[2] AS rule,
           count(if(c[3], 1, NULL)) AS n_bad, count(*) AS n_rows,
           list_sort(list_distinct(list(if(c[3], c[4], NULL)))) AS unexpected
    FROM checks
    GROUP BY feed, load_date, column_name, rule
    HAVING n_bad > 0 AND (rule <> 'null_share' OR 10 * n_bad > n_rows)
)
SELECT * FROM broken
UNION ALL
SELECT feed, load_date, '*', 'passed', 0, count(*), []
FROM records ANTI JOIN broken USING (feed, load_date)
GROUP BY feed, load_date
