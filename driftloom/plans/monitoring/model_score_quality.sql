WITH ranked AS (
    SELECT model, date_trunc('month', ts)::DATE AS month_start, true_label AS y, pred_score AS p,
           (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM prediction_logs
    WHERE true_label IN (0, 1) AND pred_score BETWEEN 0 AND 1
    WINDOW w AS (PARTITION BY model, date_trunc('month', ts) ORDER BY pred_score)
)
SELECT model, month_start, count(*) AS n, sum(y)::BIGINT AS n_positive,
       -avg(y * ln(p + 1e-10) + (1 - y) * ln(1 - p + 1e-10)) AS log_loss,
       (sum(y * mid_rank) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * (n - n_positive), 0) AS auc
FROM ranked GROUP BY model, month_start
