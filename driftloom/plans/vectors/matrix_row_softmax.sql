WITH cells AS (
    SELECT i, j, exp(sum(v) - max(sum(v)) OVER (PARTITION BY i)) AS power
    FROM matrix_cells WHERE matrix = 'a' AND NOT isnan(v) GROUP BY i, j HAVING sum(v) <> 0
)
SELECT i, j, power / sum(power) OVER (PARTITION BY i) AS v FROM cells
