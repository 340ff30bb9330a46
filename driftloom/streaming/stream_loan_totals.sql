SELECT feed, count(*) AS n_rows, coalesce(sum(approved), 0)::BIGINT AS approved_total,
       approved_total / n_rows AS approval_rate,
       avg(if(isnan(age), NULL, age)) AS mean_age,
       avg(if(isnan(income), NULL, income)) AS mean_income
FROM loan_records GROUP BY feed
