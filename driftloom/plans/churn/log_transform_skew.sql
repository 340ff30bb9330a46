WITH cells AS (
    SELECT unnest(['age', 'tenure_months', 'monthly_charge', 'total_charges', 'n_support_calls'])
               AS feature,
           unnest([age, tenure_months, monthly_charge, total_charges, n_support_calls]) AS x
    FROM subscribers
), usable AS (
    SELECT feature, CASE WHEN x > -1 AND NOT isnan(x) THEN x END AS x FROM cells
)
SELECT feature, count(x) AS n,
       CASE WHEN n < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew_before,
       CASE WHEN n < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(ln(1 + x)) END
           AS skew_after
FROM usable GROUP BY feature
