SELECT line_no,
       row_number() OVER w - 1 AS row_position,
       CASE WHEN row_number() OVER w <= 60 * count(*) OVER () // 100 THEN 'train'
            WHEN row_number() OVER w <= 80 * count(*) OVER () // 100 THEN 'val'
            ELSE 'test' END AS split,
       (ntile(3) OVER w - 1)::INT AS chunk_no
FROM raw_loans
WINDOW w AS (ORDER BY line_no)
