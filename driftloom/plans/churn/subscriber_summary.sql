WITH cells AS (
    SELECT unnest(['age', 'tenure_months', 'monthly_charge', 'total_charges', 'n_support_calls',
                   'churn']) AS column_name,
           nullif(unnest([age, tenure_months, monthly_charge, total_charges, n_support_calls,
                          churn]), 'NaN') AS x
    FROM subscribers
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, median(x) AS median, quantile_cont(x, 0.75) AS p75,
       max(x) AS max,
       CASE WHEN n < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew
FROM cells GROUP BY column_name
