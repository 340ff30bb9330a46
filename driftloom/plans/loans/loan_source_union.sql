SELECT 'raw_loans' AS source_table, line_no AS source_row, loan_id, NULL::BIGINT AS user_id,
       if(isnan(applicant_age), NULL, applicant_age) AS age,
       if(isnan(annual_income), NULL, annual_income) AS income,
       if(isnan(credit_score), NULL, credit_score) AS credit_score,
       if(isnan(loan_amount), NULL, loan_amount) AS loan_amount,
       term_months, purpose, NULL::VARCHAR AS category, approved::BIGINT AS approved
FROM raw_loans
UNION ALL
SELECT 'loan_records', record_id, NULL, user_id, if(isnan(age), NULL, age),
       if(isnan(income), NULL, income),
       credit_score, if(isnan(loan_amount), NULL, loan_amount), NULL, NULL, category, approved
FROM loan_records
