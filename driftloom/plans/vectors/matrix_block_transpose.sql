WITH ranked AS (
    SELECT i AS r, j AS c, if(isnan(v), NULL, v) AS x,
           dense_rank() OVER (ORDER BY i) > count(DISTINCT i) OVER () // 2 AS in_bottom,
           dense_rank() OVER (ORDER BY j) > count(DISTINCT j) OVER () // 2 AS in_right
    FROM matrix_cells WHERE matrix = 'a'
)
SELECT c AS i, r AS j, sum(x) AS v FROM ranked WHERE in_bottom AND in_right
GROUP BY r, c HAVING sum(x) <> 0
