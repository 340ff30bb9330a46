WITH files AS (
    SELECT file_id, file_name,
           list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines
    FROM loan_files WHERE file_format = 'csv'
), tables AS (
    SELECT file_id, file_name, list_transform(lines, lambda line: list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*"?|[^",])*)', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)) AS grid
    FROM files
), wanted AS (
    SELECT *,
           unnest(['user_id', 'credit_score', 'approved', 'age', 'income', 'category'])
               AS column_name,
           unnest(['bigint', 'bigint', 'bigint', 'double', 'double', 'string']) AS expected_type
    FROM tables
), placed AS (
    SELECT *, list_position(grid[1], column_name) AS place, len(grid[1]) AS width FROM wanted
), cells AS (
    SELECT *, [r[place] FOR r IN grid[2:]
               IF len(r) = width AND r[place] NOT IN ('', 'NA', 'N/A', 'null')] AS cells
    FROM placed
), typed AS (
    SELECT *, CASE
        WHEN coalesce(len(cells), 0) = 0 THEN NULL
        WHEN list_bool_and([regexp_full_match(c, '-?\d+') FOR c IN cells]) THEN 'bigint'
        WHEN list_bool_and([regexp_full_match(c, '-?\d+(\.\d+)?') FOR c IN cells]) THEN 'double'
        ELSE 'string' END AS found_type
    FROM cells
)
SELECT file_id, file_name, column_name,
       CASE WHEN place IS NULL THEN 'missing' ELSE 'wrong_type' END AS problem,
       expected_type, found_type
FROM typed
WHERE place IS NULL OR found_type <> expected_type
