SELECT (3 - grouping(s.region) - grouping(s.env) - grouping(s.model))::INT AS depth,
       coalesce(s.region, 'All') AS region, coalesce(s.env, 'All') AS env,
       coalesce(s.model, 'All') AS model,
       count(*) AS n_reports, coalesce(sum(requests), 0)::BIGINT AS total_requests,
       avg(if(isnan(accuracy), NULL, accuracy)) AS mean_accuracy,
       coalesce(sum(error_count), 0) / nullif(sum(requests), 0) AS error_rate
FROM serving_stats s
WHERE s.region IS NOT NULL
GROUP BY ROLLUP (s.region, s.env, s.model)
HAVING (grouping(s.env) = 1 OR s.env IS NOT NULL) AND (grouping(s.model) = 1 OR s.model IS NOT NULL)
