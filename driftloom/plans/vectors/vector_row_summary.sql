SELECT sample_id, list_sum(features) AS row_sum, list_avg(features) AS row_mean,
       list_max(features) AS row_max, list_position(features, list_max(features)) - 1 AS argmax,
       sqrt(list_sum([x * x FOR x IN features])) AS l2_norm,
       [greatest(x, 0) FOR x IN features] AS relu,
       [least(greatest(x, -1), 1) FOR x IN features] AS clipped,
       [round_even(x, 0) FOR x IN features] AS rounded
FROM class_predictions
WHERE len(features) > 0 AND len([x FOR x IN features IF NOT isnan(x)]) = len(features)
