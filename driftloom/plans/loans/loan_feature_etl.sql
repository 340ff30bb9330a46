WITH firsts AS (
    SELECT * REPLACE (
        if(isnan(applicant_age), NULL, applicant_age) AS applicant_age,
        nullif(if(isnan(annual_income), NULL, annual_income), -9999) AS annual_income,
        CASE WHEN credit_score <= 850 THEN credit_score END AS credit_score,
        if(isnan(loan_amount), NULL, loan_amount) AS loan_amount)
    FROM raw_loans
    WHERE loan_id IS NOT NULL AND approved IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY line_no) = 1
), clipped AS (
    SELECT * REPLACE (
        CASE WHEN applicant_age < 18 THEN 18 WHEN applicant_age > 100 THEN 100
             ELSE applicant_age END AS applicant_age,
        CASE WHEN annual_income < 0 THEN 0 ELSE annual_income END AS annual_income,
        CASE WHEN credit_score < 300 THEN 300 ELSE credit_score END AS credit_score,
        CASE WHEN loan_amount < 100 THEN 100 ELSE loan_amount END AS loan_amount)
    FROM firsts
), clean AS (
    SELECT
        loan_id,
        trunc(coalesce(applicant_age, median(applicant_age) OVER ()))::INT AS applicant_age,
        coalesce(annual_income, median(annual_income) OVER ()) AS annual_income,
        trunc(coalesce(credit_score, median(credit_score) OVER ()))::INT AS credit_score,
        loan_amount,
        term_months,
        coalesce(lower(regexp_replace(purpose, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
                 'unknown') AS purpose,
        lower(regexp_replace(employment, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
            AS employment,
        approved,
        CASE WHEN regexp_full_match(application_ts, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
             THEN try_strptime(application_ts, '%Y-%m-%d %H:%M:%S') END AS application_ts
    FROM clipped
)
SELECT
    *,
    loan_amount / CASE WHEN annual_income < 1 THEN 1 ELSE annual_income END AS debt_to_income,
    loan_amount / nullif(term_months, 0) AS monthly_payment,
    annual_income / applicant_age AS income_per_age,
    ln(1 + annual_income) AS log_income,
    ln(1 + loan_amount) AS log_loan_amount,
    CASE WHEN applicant_age > 65 THEN '65+' WHEN applicant_age > 50 THEN '50-65'
         WHEN applicant_age > 35 THEN '35-50' WHEN applicant_age > 25 THEN '25-35'
         WHEN applicant_age > 18 THEN '18-25' END AS age_group,
    CASE WHEN credit_score > 800 THEN 'exceptional' WHEN credit_score > 740 THEN 'very_good'
         WHEN credit_score > 670 THEN 'good' WHEN credit_score > 580 THEN 'fair'
         WHEN credit_score > 300 THEN 'poor' END AS credit_tier,
    CASE employment WHEN 'employed' THEN 2 WHEN 'unemployed' THEN 0 ELSE 1 END AS employment_enc,
    purpose = 'business' AS purpose_business,
    purpose = 'home' AS purpose_home,
    purpose = 'personal' AS purpose_personal,
    purpose = 'unknown' AS purpose_unknown,
    hour(application_ts)::INT AS app_hour,
    month(application_ts)::INT AS app_month,
    (isodow(application_ts) - 1)::INT AS app_weekday,
    CASE WHEN isodow(application_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM clean
