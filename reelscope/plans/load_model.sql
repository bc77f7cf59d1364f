SELECT 'movie' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM movie
UNION ALL SELECT 'performance', count(*) FROM performance
UNION ALL SELECT 'distribution', count(*) FROM distribution
UNION ALL SELECT 'user_reviews', count(*) FROM user_reviews
UNION ALL SELECT 'expert_reviews', count(*) FROM expert_reviews
