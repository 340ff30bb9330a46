WITH users AS (
    SELECT *, row_number() OVER (ORDER BY user_id) - 1 AS row_position, count(*) OVER () AS n
    FROM (SELECT DISTINCT user_id, if(isnan(age), NULL, age) AS age,
                 if(isnan(score), NULL, score) AS score, tier, active, purchases
          FROM user_profiles)
), selectors (selector, first, last) AS (
    VALUES ('head', 1, 5), ('tail', 1, 5), ('listed', 1, 2), ('corner', 1, 3), ('label_block', 1, 2),
           ('label_cell', 2, 2), ('position_cell', 2, 2), ('where', 2, 2)
)
SELECT selector, user_id, row_position,
       ['age', 'score', 'tier', 'active', 'purchases'][first:last] AS selected_columns,
       if(first = 1, age, NULL) AS age, score, if(last >= 3, tier, NULL) AS tier,
       if(last = 5, active, NULL) AS active, if(last = 5, purchases, NULL) AS purchases
FROM users, selectors
WHERE CASE selector
    WHEN 'head' THEN row_position < 2
    WHEN 'tail' THEN row_position >= n - 2
    WHEN 'listed' THEN row_position IN (0, 2, 4)
    WHEN 'corner' THEN row_position >= n - 5
    WHEN 'label_block' THEN user_id BETWEEN 3 AND 6
    WHEN 'label_cell' THEN user_id = 1
    WHEN 'position_cell' THEN row_position = 0
    ELSE score > 70 END
