WITH files AS (
    SELECT file_id, file_format, CASE
        WHEN file_format = 'jsonl'
            THEN list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '')
        ELSE json_extract(try_cast(content AS JSON), '$[*]')::VARCHAR[] END AS items
    FROM loan_files WHERE file_format IN ('jsonl', 'json')
), records AS (
    SELECT file_id, generate_subscripts(items, 1) AS record_no, file_format,
           try_cast(unnest(items) AS JSON) AS j
    FROM files
)
SELECT
    file_id,
    record_no,
    file_format,
    CASE WHEN json_type(j, '$.user_id') LIKE '%BIGINT'
         THEN try_cast(j ->> 'user_id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (j ->> 'age')::DOUBLE END AS age,
    CASE WHEN json_type(j, '$.income') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (j ->> 'income')::DOUBLE END AS income,
    CASE WHEN json_type(j, '$.credit_score') LIKE '%BIGINT'
         THEN try_cast(j ->> 'credit_score' AS BIGINT) END AS credit_score,
    CASE WHEN json_type(j, '$.loan_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (j ->> 'loan_amount')::DOUBLE END AS loan_amount,
    CASE WHEN json_type(j, '$.approved') LIKE '%BIGINT'
         THEN try_cast(j ->> 'approved' AS BIGINT) END AS approved,
    CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN j ->> 'category' END AS category,
    CASE WHEN json_type(j, '$.review.remark') = 'VARCHAR' THEN j ->> '$.review.remark' END AS remark
FROM records
WHERE json_type(j) = 'OBJECT'
