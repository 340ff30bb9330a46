WITH files AS (
    SELECT file_id, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines
    FROM loan_files WHERE file_format = 'csv'
), lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no FROM files
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM lines
), records AS (
    SELECT r.file_id, r.record_no, list_transform(
        ['user_id', 'age', 'income', 'credit_score', 'loan_amount', 'approved', 'category'],
        lambda name: r.fields[list_position(h.fields, name)]) AS f
    FROM split r JOIN split h ON h.file_id = r.file_id AND h.record_no = 0
    WHERE r.record_no > 0 AND len(r.fields) = len(h.fields)
      AND len(regexp_extract_all(r.line, '"')) % 2 = 0
)
SELECT
    file_id,
    record_no,
    try_cast(regexp_extract(f[1], '^-?\d+$') AS BIGINT) AS user_id,
    try_cast(regexp_extract(f[2], '^-?\d+(\.\d+)?$') AS DOUBLE) AS age,
    try_cast(regexp_extract(f[3], '^-?\d+(\.\d+)?$') AS DOUBLE) AS income,
    try_cast(regexp_extract(f[4], '^-?\d+$') AS BIGINT) AS credit_score,
    try_cast(regexp_extract(f[5], '^-?\d+(\.\d+)?$') AS DOUBLE) AS loan_amount,
    try_cast(regexp_extract(f[6], '^-?\d+$') AS BIGINT) AS approved,
    CASE WHEN f[7] NOT IN ('', 'NA', 'N/A', 'null') THEN f[7] END AS category
FROM records
