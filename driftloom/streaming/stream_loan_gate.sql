SELECT line_no, loan_id, approved,
       CASE WHEN loan_id IS NOT NULL AND approved IN (0, 1) THEN 'accepted' ELSE 'quarantine' END
           AS destination,
       CASE WHEN loan_id IS NULL THEN 'missing_loan_id' WHEN approved IN (0, 1) THEN NULL
            ELSE 'invalid_label' END AS reason
FROM raw_loans
