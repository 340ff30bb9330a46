WITH cells AS (
    SELECT customer_id,
           unnest(['age', 'tenure_months', 'monthly_charge', 'total_charges', 'n_support_calls'])
               AS feature,
           nullif(unnest([age, tenure_months, monthly_charge, total_charges, n_support_calls]),
                  'NaN') AS x
    FROM subscribers
), scaled AS (
    SELECT customer_id, feature,
           (x - min(x) OVER f) / nullif(max(x) OVER f - min(x) OVER f, 0) AS a,
           (x - avg(x) OVER f) / nullif(stddev_samp(x) OVER f, 0) AS b,
           (x - median(x) OVER f)
               / nullif(quantile_cont(x, 0.75) OVER f - quantile_cont(x, 0.25) OVER f, 0) AS c
    FROM cells WINDOW f AS (PARTITION BY feature)
)
SELECT * FROM scaled
PIVOT (max(a) AS minmax, max(b) AS standard, max(c) AS robust
       FOR feature IN ('age', 'tenure_months', 'monthly_charge', 'total_charges',
           'n_support_calls'))
