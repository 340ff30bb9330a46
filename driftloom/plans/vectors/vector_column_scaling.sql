WITH cells AS (
    SELECT sample_id, unnest(features) AS x, generate_subscripts(features, 1) AS k
    FROM class_predictions
    WHERE len(features) = 10 AND len([e FOR e IN features IF NOT isnan(e)]) = 10
), fit AS (
    SELECT k, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS lo, max(x) AS hi
    FROM cells GROUP BY k HAVING min(x) < max(x)
)
SELECT sample_id, list((x - mean) / std ORDER BY k) AS z_scores,
       list((x - lo) / (hi - lo) ORDER BY k) AS minmax
FROM cells LEFT JOIN fit USING (k) GROUP BY sample_id
