WITH layers AS (
    SELECT * FROM model_registry
    WHERE len(weights) = 10 AND list_bool_and([coalesce(len(w) = 5, false) FOR w IN weights])
      AND len(bias) = 5 AND len([x FOR x IN flatten(weights) || bias IF NOT isnan(x)]) = 55
), scored AS (
    SELECT sample_id, model, CASE
        WHEN model_id IS NOT NULL AND len(features) = 10
         AND len([x FOR x IN features IF NOT isnan(x)]) = 10
        THEN [bias[k] + list_sum([features[j] * weights[j][k] FOR j IN range(1, 11)])
              FOR k IN range(1, 6)] END AS logits
    FROM class_predictions LEFT JOIN layers ON model_id = model
), powers AS (
    SELECT *, [exp(x - list_max(logits)) FOR x IN logits] AS e FROM scored
)
SELECT sample_id, model, logits, [x / list_sum(e) FOR x IN e] AS probabilities,
       list_position(logits, list_max(logits)) - 1 AS best_class
FROM powers
