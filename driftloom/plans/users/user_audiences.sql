WITH users AS (
    SELECT user_id, tier, active, purchases, if(isnan(age), NULL, age) AS age,
           if(isnan(score), NULL, score) AS score
    FROM user_profiles
)
SELECT 'active_gold' AS audience, user_id FROM users WHERE tier = 'gold' AND active
UNION SELECT 'high_value', user_id FROM users WHERE score > 70 OR purchases > 40
UNION SELECT 'young_active', user_id FROM users WHERE active AND (age IS NULL OR age <= 40)
UNION SELECT 'bronze_silver', user_id FROM users WHERE tier = 'bronze' OR tier = 'silver'
UNION SELECT 'mid_score', user_id FROM users WHERE score >= 40 AND score <= 70
UNION SELECT 'senior_gold', user_id FROM users WHERE age > 30 AND score > 60 AND tier = 'gold'
UNION SELECT 'prime', user_id FROM users
      WHERE age >= 25 AND age <= 45 AND score > 50 AND tier IS DISTINCT FROM 'bronze'
UNION SELECT 'engaged', user_id FROM users WHERE active AND (score > 80 OR purchases > 30)
