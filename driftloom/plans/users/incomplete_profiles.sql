WITH gaps AS (
    SELECT DISTINCT user_id, list_where(
        ['name', 'age', 'income', 'score', 'city', 'category', 'joined_date', 'salary_str', 'tier',
         'active', 'purchases'],
        [name IS NULL, if(isnan(age), NULL, age) IS NULL, if(isnan(income), NULL, income) IS NULL,
         if(isnan(score), NULL, score) IS NULL, city IS NULL, category IS NULL, joined_date IS NULL,
         salary_str IS NULL, tier IS NULL, active IS NULL, purchases IS NULL]) AS missing_columns
    FROM user_profiles
)
SELECT *, len(missing_columns)::INT AS n_missing, len(missing_columns) = 11 AS all_missing
FROM gaps WHERE len(missing_columns) > 0
