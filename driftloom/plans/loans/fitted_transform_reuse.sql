WITH cells AS (
    SELECT record_id, feed, unnest(range(4)) AS slot,
           nullif(unnest([age, income, credit_score, loan_amount]), 'NaN') AS x
    FROM loan_records
), filled AS (
    SELECT record_id, feed, slot,
           coalesce(x, median(x) FILTER (feed = 'training') OVER (PARTITION BY slot)) AS x
    FROM cells
), fit AS (
    SELECT slot, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_samp(x) END AS std
    FROM filled WHERE feed = 'training' GROUP BY slot
)
SELECT record_id, feed,
       max((x - mean) / std) FILTER (slot = 0) AS age_scaled,
       max((x - mean) / std) FILTER (slot = 1) AS income_scaled,
       max((x - mean) / std) FILTER (slot = 2) AS credit_score_scaled,
       max((x - mean) / std) FILTER (slot = 3) AS loan_amount_scaled
FROM filled LEFT JOIN fit USING (slot)
WHERE feed <> 'training'
GROUP BY record_id, feed
