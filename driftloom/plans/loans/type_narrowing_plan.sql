WITH integers AS (
    SELECT unnest(['record_id', 'user_id', 'credit_score', 'approved']) AS column_name,
           coalesce(unnest([record_id, user_id, credit_score, approved]), 0) AS x
    FROM loan_records
), doubles AS (
    SELECT unnest(['age', 'income', 'loan_amount']) AS column_name,
           unnest([age, income, loan_amount]) AS x
    FROM loan_records
), texts AS (
    SELECT unnest(['feed', 'category']) AS column_name, unnest([feed, category]) AS x
    FROM loan_records
)
SELECT column_name, 'bigint' AS source_type,
       CASE WHEN min(x) >= -128 AND max(x) <= 127 THEN 'tinyint'
            WHEN min(x) >= -32768 AND max(x) <= 32767 THEN 'smallint'
            WHEN min(x) >= -2147483648 AND max(x) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM integers GROUP BY column_name
UNION ALL
SELECT column_name, 'double',
       CASE WHEN bool_and(try_cast(x AS FLOAT)::DOUBLE IS NOT DISTINCT FROM x) THEN 'float'
            ELSE 'double' END
FROM doubles GROUP BY column_name
UNION ALL
SELECT column_name, 'string',
       CASE WHEN 2 * count(DISTINCT x) < count(*) THEN 'category' ELSE 'string' END
FROM texts GROUP BY column_name
UNION ALL
SELECT 'load_date', 'date', 'date'
