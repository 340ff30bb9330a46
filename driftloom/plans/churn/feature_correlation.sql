WITH cells AS (
    SELECT customer_id,
           unnest(['age', 'tenure_months', 'monthly_charge', 'total_charges', 'n_support_calls'])
               AS feature,
           nullif(unnest([age, tenure_months, monthly_charge, total_charges, n_support_calls]),
                  'NaN') AS x
    FROM subscribers
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n,
       covar_samp(a.x, b.x) AS covariance, nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells a JOIN cells b USING (customer_id)
GROUP BY ALL
