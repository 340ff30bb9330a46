SELECT sample_id, true_label,
       CASE WHEN ([len(r) FOR r IN pixels] = [8, 8, 8, 8, 8, 8, 8, 8]
                  AND list_count(flatten(pixels)) = 64) IS NOT TRUE THEN 'bad_image'
            WHEN (len(features) = 10
                  AND len([x FOR x IN features IF NOT isnan(x)]) = 10) IS NOT TRUE
                      THEN 'bad_features'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN flatten(pixels)::DOUBLE[] || features END AS input_vector
FROM class_predictions
