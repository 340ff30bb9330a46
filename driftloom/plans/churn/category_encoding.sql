WITH levelled AS (
    SELECT *, (SELECT list_sort(list_distinct(list(plan)))[2:] FROM subscribers) AS levels
    FROM subscribers
)
SELECT customer_id,
       [CASE WHEN level = plan THEN 1 ELSE 0 END FOR level IN levels] AS plan_one_hot,
       CASE WHEN area IS NOT NULL THEN avg(churn) OVER (PARTITION BY area) END AS area_target_enc
FROM levelled
