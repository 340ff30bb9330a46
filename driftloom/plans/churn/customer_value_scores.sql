WITH scored AS (
    SELECT *, CASE WHEN plan IS NOT NULL THEN avg(churn) OVER (PARTITION BY plan) END AS churn_risk,
           floor((epoch_us(TIMESTAMP '2024-01-01') - epoch_us(last_login)) / 86400e6)::INT AS idle
    FROM subscribers
)
SELECT customer_id, churn_risk,
       coalesce(if(isnan(total_charges), NULL, total_charges) / nullif(churn_risk, 0), 0)
           AS lifetime_value,
       idle AS days_since_login,
       CASE WHEN idle <= 7 THEN 3 WHEN idle <= 30 THEN 2 WHEN idle <= 90 THEN 1 ELSE 0 END
           AS recency_score
FROM scored
