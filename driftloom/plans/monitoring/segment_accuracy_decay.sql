WITH feedback AS (
    SELECT prediction_id, last(true_label ORDER BY labeled_at, feedback_id) AS newer
    FROM label_feedback WHERE true_label IN (0, 1) GROUP BY prediction_id
), calls AS (
    SELECT model, user_id, (pred_label = coalesce(newer, true_label))::INT AS hit,
           dense_rank() OVER (PARTITION BY model ORDER BY ts::DATE) <= 30 AS baseline,
           dense_rank() OVER (PARTITION BY model ORDER BY ts::DATE DESC) <= 7 AS recent
    FROM (SELECT DISTINCT * FROM prediction_logs) LEFT JOIN feedback USING (prediction_id)
    WHERE pred_label IN (0, 1) AND coalesce(newer, true_label) IN (0, 1)
), fields AS (
    SELECT calls.*, unnest(['tier', 'city']) AS dimension,
           lower(regexp_replace(unnest([tier, city]), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
               AS plain
    FROM calls LEFT JOIN (SELECT DISTINCT user_id, tier, city FROM user_profiles) USING (user_id)
    WHERE baseline OR recent
)
SELECT model, dimension,
       CASE WHEN dimension = 'city' AND plain IN ('new york', 'nyc') THEN 'new_york'
            WHEN dimension = 'city' AND plain IN ('la', 'los angeles') THEN 'los_angeles'
            ELSE coalesce(plain, 'unknown') END AS segment,
       count(*) FILTER (baseline) AS n_baseline, count(*) FILTER (recent) AS n_recent,
       avg(hit) FILTER (baseline) AS baseline_accuracy, avg(hit) FILTER (recent) AS recent_accuracy,
       baseline_accuracy - recent_accuracy AS acc_drop,
       least(n_baseline, n_recent) >= 100 AND acc_drop > 0.03 + 1e-9 AS alert
FROM fields GROUP BY 1, 2, 3
