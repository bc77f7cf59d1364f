-- All-time mean and count of critic and user scores per film.
WITH critics AS (
    SELECT movie_id, avg(idvscore) AS critic_mean, count(*) AS critic_n
    FROM expert_reviews WHERE idvscore IS NOT NULL GROUP BY movie_id
),
users AS (
    SELECT movie_id, avg(idvscore) AS user_mean, count(*) AS user_n
    FROM user_reviews WHERE idvscore IS NOT NULL GROUP BY movie_id
)
SELECT m.url, c.critic_mean, CAST(coalesce(c.critic_n, 0) AS BIGINT) AS critic_n,
    u.user_mean, CAST(coalesce(u.user_n, 0) AS BIGINT) AS user_n
FROM movie m
LEFT JOIN critics c ON c.movie_id = m.movie_id
LEFT JOIN users u ON u.movie_id = m.movie_id
