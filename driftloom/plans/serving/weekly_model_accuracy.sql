WITH reports AS (
    SELECT model, date_trunc('week', ts)::DATE + 6 AS week_end,
           if(isnan(accuracy), NULL, accuracy) AS x
    FROM serving_stats WHERE model IS NOT NULL
), calendar AS (
    SELECT model,
           unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM reports GROUP BY model
)
SELECT model, week_end, count(x) AS n_values, avg(x) AS mean_accuracy
FROM calendar LEFT JOIN reports USING (model, week_end) GROUP BY ALL
