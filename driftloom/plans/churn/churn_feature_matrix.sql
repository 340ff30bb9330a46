WITH s AS (
    SELECT * REPLACE (if(isnan(monthly_charge), NULL, monthly_charge) AS monthly_charge,
                      if(isnan(total_charges), NULL, total_charges) AS total_charges),
           CASE WHEN tenure_months < 1 THEN 1 ELSE tenure_months END AS months
    FROM subscribers
)
SELECT
    customer_id,
    CASE plan WHEN 'basic' THEN 0 WHEN 'standard' THEN 1 WHEN 'premium' THEN 2 END AS plan_label,
    CASE WHEN plan IS NOT NULL THEN avg(churn) OVER (PARTITION BY plan) END AS plan_target_enc,
    coalesce(contract = 'one-year', false) AS contract_one_year,
    coalesce(contract = 'two-year', false) AS contract_two_year,
    age,
    tenure_months,
    monthly_charge,
    total_charges / months AS charge_per_month,
    n_support_calls / months AS support_per_month,
    CASE WHEN total_charges > -1 THEN ln(1 + total_charges) END AS log_total_charges,
    coalesce(monthly_charge > quantile_cont(monthly_charge, 0.75) OVER (), false)::INT
        AS high_value,
    coalesce(tenure_months > 24, false)::INT AS veteran,
    coalesce(n_support_calls > 5, false)::INT AS at_risk,
    floor((epoch_us(TIMESTAMP '2024-01-01') - epoch_us(last_login)) / 86400e6)::INT
        AS days_since_login,
    coalesce(isodow(last_login) >= 6, false)::INT AS login_is_weekend,
    churn
FROM s
