SELECT record_id, user_id, if(isnan(age), NULL, age) AS age, approved FROM loan_records
WHERE approved = 1
