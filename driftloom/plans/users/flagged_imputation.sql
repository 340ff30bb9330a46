WITH users AS (
    SELECT DISTINCT user_id, category, tier, if(isnan(income), NULL, income) AS income
    FROM user_profiles
)
SELECT
    user_id,
    coalesce(u.category, (SELECT category FROM users WHERE category IS NOT NULL
                          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS category,
    coalesce(u.tier, (SELECT tier FROM users WHERE tier IS NOT NULL
                      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS tier,
    CASE WHEN u.income < 0 THEN (SELECT avg(income) FROM users WHERE income > 0)
         ELSE u.income END AS income,
    (u.category IS NULL)::INT AS category_missing,
    (u.tier IS NULL)::INT AS tier_missing,
    (u.income IS NULL)::INT AS income_missing,
    coalesce(u.income < 0, false)::INT AS income_replaced
FROM users u
