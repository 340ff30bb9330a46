WITH elements AS (
    SELECT sample_id, generate_subscripts(features, 1) - 1 AS place, unnest(features) AS element
    FROM class_predictions
), finite AS (
    SELECT sample_id, place::INT AS feature_no, if(isfinite(element), element, NULL) AS x
    FROM elements
)
SELECT *, CASE WHEN x >= 0 THEN sqrt(x) END AS sqrt_x,
       CASE WHEN isfinite(exp(x)) THEN exp(x) END AS exp_x,
       CASE WHEN x > -1 THEN ln(1 + x) END AS log1p_x,
       sin(x) AS sin_x, ceil(x) AS ceil_x, floor(x) AS floor_x
FROM finite
