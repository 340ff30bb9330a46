SELECT file_format, record_id, feed, load_date, user_id,
       if(isnan(age), NULL, age) AS age, if(isnan(income), NULL, income) AS income, credit_score,
       if(isnan(loan_amount), NULL, loan_amount) AS loan_amount, approved,
       CASE WHEN file_format = 'csv' THEN nullif(category, '') ELSE category END AS category
FROM (SELECT *, unnest(['csv', 'jsonl', 'json', 'parquet']) AS file_format FROM loan_records)
