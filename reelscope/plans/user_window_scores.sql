-- Mean and count of user scores dated after day 3 and up to day 28 from release.
SELECT m.movie_id, m.url, avg(u.idvscore) AS userscore_mean, CAST(count(*) AS INTEGER) AS users_n
FROM user_reviews u JOIN movie m ON m.movie_id = u.movie_id
WHERE u.idvscore IS NOT NULL AND u.datep > m.reldate + INTERVAL 3 DAY AND u.datep <= m.reldate + INTERVAL 28 DAY
GROUP BY m.movie_id, m.url
