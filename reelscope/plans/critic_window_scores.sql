-- Mean and count of critic scores dated from 7 days before to 3 days after release, both included.
SELECT m.movie_id, m.url, avg(e.idvscore) AS criticscore_mean, CAST(count(*) AS INTEGER) AS critics_n
FROM expert_reviews e JOIN movie m ON m.movie_id = e.movie_id
WHERE e.idvscore IS NOT NULL AND e.date BETWEEN m.reldate - INTERVAL 7 DAY AND m.reldate + INTERVAL 3 DAY
GROUP BY m.movie_id, m.url
