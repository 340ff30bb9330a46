WITH files AS (
    SELECT file_id,
           list_filter(regexp_split_to_array(content, '\r?\n')[3:], lambda l: l <> '') AS lines
    FROM loan_files WHERE file_format = 'txt'
), lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no FROM files
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ';', '((?:"[^"]*"|[^";])*);', 1),
        lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM lines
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
FROM split
WHERE len(f) = 7 AND len(regexp_extract_all(line, '"')) % 2 = 0
