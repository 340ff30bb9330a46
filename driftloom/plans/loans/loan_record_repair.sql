WITH filled AS (
    SELECT
        record_id,
        user_id,
        coalesce(if(isnan(age), NULL, age), median(if(isnan(age), NULL, age)) OVER ()) AS age,
        coalesce(if(isnan(income), NULL, income), median(if(isnan(income), NULL, income)) OVER ())
            AS raw_income,
        coalesce(credit_score, median(credit_score) OVER ()) AS credit_score,
        coalesce(if(isnan(loan_amount), NULL, loan_amount),
            median(if(isnan(loan_amount), NULL, loan_amount)) OVER ())
            AS loan_amount,
        coalesce(approved, median(approved) OVER ()) <> 0 AS approved,
        coalesce(category, 'UNKNOWN') AS category
    FROM loan_records
)
SELECT record_id, user_id, age,
       CASE WHEN raw_income < 0 THEN 0 WHEN raw_income > 200000 THEN 200000
            ELSE raw_income END AS income,
       credit_score, loan_amount, approved, category,
       coalesce(raw_income < 0 OR raw_income > 200000, false) AS income_clipped
FROM filled
