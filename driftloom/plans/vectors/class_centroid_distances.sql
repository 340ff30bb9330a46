WITH cells AS (
    SELECT sample_id, true_label, unnest(features) AS x, generate_subscripts(features, 1) AS k
    FROM class_predictions
    WHERE len(features) = 10 AND len([e FOR e IN features IF NOT isnan(e)]) = 10
), centroids AS (
    SELECT true_label AS class_label, k, avg(x) AS c FROM cells
    WHERE true_label IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT sample_id, class_label, sum(x * c ORDER BY k) AS dot_product,
           sqrt(sum((x - c) * (x - c) ORDER BY k)) AS distance
    FROM cells JOIN centroids USING (k) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY distance, class_label) = 1
           AS is_nearest
FROM pairs
