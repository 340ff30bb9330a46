WITH files AS (
    SELECT file_id, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines
    FROM loan_files WHERE file_format = 'csv'
), lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no FROM files
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*"?|[^",])*)', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM lines
)
SELECT
    r.file_id,
    r.record_no,
    try_cast(regexp_extract(r.fields[list_position(h.fields, 'user_id')], '^-?\d+$') AS BIGINT)
        AS user_id,
    try_cast(regexp_extract(r.fields[list_position(h.fields, 'age')], '^-?\d+(\.\d+)?$') AS DOUBLE)
        AS age,
    CASE r.fields[list_position(h.fields, 'approved')] WHEN '1' THEN true WHEN '0' THEN false END
        AS approved
FROM split r JOIN split h ON h.file_id = r.file_id AND h.record_no = 0
WHERE r.record_no BETWEEN 1 AND 10
