WITH entries AS (
    SELECT i::HUGEINT * (max(j::HUGEINT) OVER () + 1) + j AS place, if(isnan(v), NULL, v) AS x
    FROM matrix_cells WHERE matrix = 'a'
)
SELECT place // 64 AS i, (place % 64)::BIGINT AS j, sum(x) AS v
FROM entries GROUP BY place HAVING sum(x) <> 0
