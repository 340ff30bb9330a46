SELECT line_no, loan_id,
       row_number() OVER loan AS occurrence,
       min(line_no) OVER loan AS first_line_no,
       row_number() OVER (
           PARTITION BY loan_id, if(isnan(applicant_age), NULL, applicant_age),
           if(isnan(annual_income), NULL, annual_income),
                        if(isnan(credit_score), NULL, credit_score),
                        if(isnan(loan_amount), NULL, loan_amount), term_months,
                        purpose, employment, approved, application_ts
           ORDER BY line_no) > 1 AS exact_copy
FROM raw_loans
WHERE loan_id IS NOT NULL
WINDOW loan AS (PARTITION BY loan_id ORDER BY line_no)
QUALIFY occurrence > 1
