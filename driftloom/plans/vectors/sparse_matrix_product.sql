WITH cells AS (
    SELECT matrix, i, j, sum(v) AS x FROM matrix_cells WHERE NOT isnan(v)
    GROUP BY ALL HAVING sum(v) <> 0
)
SELECT a.i, b.j, sum(a.x * b.x) AS v
FROM cells a JOIN cells b ON a.j = b.i
WHERE a.matrix = 'a' AND b.matrix = 'b' GROUP BY ALL
