WITH s AS (
    SELECT *, if(isnan(monthly_charge), NULL, monthly_charge) AS charge FROM subscribers
)
SELECT customer_id, age::BIGINT * tenure_months AS age_x_tenure,
       charge * charge AS monthly_charge_squared,
       CASE WHEN age > 75 THEN NULL WHEN age > 60 THEN '60-75' WHEN age > 45 THEN '45-60'
            WHEN age > 30 THEN '30-45' WHEN age > 18 THEN '18-30' END AS age_band,
       CASE WHEN charge <= quantile_cont(charge, 0.25) OVER () THEN 'Q1'
            WHEN charge <= quantile_cont(charge, 0.5) OVER () THEN 'Q2'
            WHEN charge <= quantile_cont(charge, 0.75) OVER () THEN 'Q3'
            WHEN charge IS NOT NULL THEN 'Q4' END AS charge_band,
       hour(last_login)::INT AS login_hour, (isodow(last_login) - 1)::INT AS login_weekday,
       sin(hour(last_login) * pi() / 12) AS login_hour_sin,
       ceil(tenure_months / 12)::BIGINT AS years_begun,
       floor(tenure_months / 12)::BIGINT AS years_completed
FROM s
