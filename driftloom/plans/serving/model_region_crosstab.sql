WITH counts AS (
    SELECT model, region, count(*) AS n FROM serving_stats
    WHERE model IS NOT NULL AND region IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT model, sum(n) AS total, unnest((SELECT list(DISTINCT region) FROM counts)) AS region
    FROM counts GROUP BY model
)
SELECT model, region, coalesce(c.n, 0) AS n,
       round_even(1000 * coalesce(c.n, 0) / total, 0) / 10 AS row_pct,
       row_number() OVER (ORDER BY c.n DESC NULLS LAST, model, region) = 1 AS is_top
FROM grid LEFT JOIN counts c USING (model, region)
