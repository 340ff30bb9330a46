WITH regions AS (
    SELECT model, region AS top_region FROM serving_stats WHERE region IS NOT NULL
    GROUP BY model, region
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, region) = 1
)
SELECT model, count(*) AS n,
       avg(if(isnan(latency_ms), NULL, latency_ms)) AS mean_latency,
       quantile_cont(if(isnan(latency_ms), NULL, latency_ms), 0.95) AS p95_latency,
       avg(if(isnan(accuracy), NULL, accuracy)) AS mean_accuracy,
       coalesce(sum(error_count), 0)::BIGINT AS total_errors,
       coalesce(sum(requests), 0)::BIGINT AS total_requests,
       total_errors / nullif(total_requests, 0) AS error_rate,
       count(*) FILTER (if(isnan(latency_ms), NULL, latency_ms) > 150) / count(*) AS sla_breach,
       any_value(top_region) AS top_region
FROM serving_stats LEFT JOIN regions USING (model)
WHERE model IS NOT NULL GROUP BY model
