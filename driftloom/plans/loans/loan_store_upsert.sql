SELECT loan_id, line_no,
       if(isnan(applicant_age), NULL, applicant_age) AS applicant_age,
       if(isnan(annual_income), NULL, annual_income) AS annual_income,
       if(isnan(credit_score), NULL, credit_score) AS credit_score,
       if(isnan(loan_amount), NULL, loan_amount) AS loan_amount,
       term_months, purpose, employment, approved, application_ts
FROM raw_loans
WHERE loan_id IS NOT NULL AND approved IN (0, 1)
QUALIFY line_no = max(line_no) OVER (PARTITION BY loan_id)
