SELECT user_id,
       CASE WHEN s > 80 THEN 100 ELSE s END AS score,
       CASE WHEN s >= 70 THEN 'high' WHEN s >= 40 THEN 'mid' ELSE 'low' END AS segment,
       CASE WHEN s >= 60 THEN 'pass' ELSE 'fail' END AS grade,
       CASE WHEN purchases > 45 THEN 'platinum' ELSE tier END AS tier
FROM (SELECT DISTINCT user_id, if(isnan(score), NULL, score) AS s, tier, purchases
      FROM user_profiles)
