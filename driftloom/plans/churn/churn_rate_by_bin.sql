WITH cuts AS (
    SELECT churn, age, tenure_months, if(isnan(monthly_charge), NULL, monthly_charge) AS charge,
           quantile_cont(if(isnan(monthly_charge), NULL, monthly_charge),
               [0.25, 0.5, 0.75]) OVER () AS charge_cuts,
           quantile_cont(tenure_months, [0.2, 0.4, 0.6, 0.8]) OVER () AS tenure_cuts
    FROM subscribers
), binned AS (
    SELECT churn, unnest(['age', 'monthly_charge', 'tenure_months']) AS binning, unnest([
        CASE WHEN age > 75 THEN NULL WHEN age > 60 THEN '60-75' WHEN age > 45 THEN '45-60'
             WHEN age > 30 THEN '30-45' WHEN age > 18 THEN '18-30' END,
        'Q' || 1 + list_sum([(charge > c + 1e-9)::INT FOR c IN charge_cuts]),
        'Q' || 1 + list_sum([(tenure_months > c + 1e-9)::INT FOR c IN tenure_cuts])]) AS bin_label
    FROM cuts
)
SELECT binning, bin_label, count(*) AS n, avg(churn) AS churn_rate,
       avg(churn) IS NOT NULL AND row_number() OVER (
           PARTITION BY binning ORDER BY avg(churn) DESC NULLS LAST, bin_label) = 1 AS is_highest
FROM binned WHERE bin_label IS NOT NULL GROUP BY binning, bin_label
