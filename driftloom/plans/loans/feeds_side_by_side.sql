WITH numbered AS (
    SELECT feed, record_id, if(isnan(income), NULL, income) AS income, approved,
           row_number() OVER (PARTITION BY feed ORDER BY record_id) - 1 AS row_position
    FROM loan_records
)
SELECT row_position,
       w.record_id AS record_id_web, w.income AS income_web, w.approved AS approved_web,
       m.record_id AS record_id_mobile, m.income AS income_mobile, m.approved AS approved_mobile
FROM (FROM numbered WHERE feed = 'web') w
FULL JOIN (FROM numbered WHERE feed = 'mobile') m USING (row_position)
