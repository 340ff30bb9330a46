WITH known AS (
    UNPIVOT (SELECT 'user_profiles' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
             FROM (SELECT * REPLACE (if(isnan(age), NULL, age) AS age,
                          if(isnan(income), NULL, income) AS income,
                                     if(isnan(score), NULL, score) AS score) FROM user_profiles))
    ON * EXCLUDE (table_name, n_rows)
    UNION ALL
    UNPIVOT (SELECT 'raw_loans' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
             FROM (SELECT * REPLACE (if(isnan(applicant_age), NULL, applicant_age) AS applicant_age,
                                     if(isnan(annual_income), NULL, annual_income) AS annual_income,
                                     if(isnan(credit_score), NULL, credit_score) AS credit_score,
                                     if(isnan(loan_amount), NULL, loan_amount) AS loan_amount)
                                     FROM raw_loans))
    ON * EXCLUDE (table_name, n_rows)
    UNION ALL
    UNPIVOT (SELECT 'subscribers' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
             FROM (SELECT * REPLACE (if(isnan(monthly_charge), NULL, monthly_charge)
                        AS monthly_charge,
                                     if(isnan(total_charges), NULL, total_charges)
                                         AS total_charges) FROM subscribers))
    ON * EXCLUDE (table_name, n_rows)
)
SELECT table_name, name AS column_name, n_rows, n_rows - value AS n_missing,
       100 * n_missing / nullif(n_rows, 0) AS missing_pct, n_missing > 0 AS any_missing,
       n_missing = n_rows AS all_missing, 2 * n_missing < n_rows AS keep_column
FROM known
