-- Per film, critic scores from 7 days before to 3 days after release: count, mean, sample spread, share of 60 or more.
SELECT m.url, CAST(count(*) AS BIGINT) AS critics_n, avg(e.idvscore) AS mean_score,
    stddev_samp(e.idvscore) AS score_std, avg(CASE WHEN e.idvscore >= 60 THEN 1.0 ELSE 0.0 END) AS share_at_least_60
FROM expert_reviews e JOIN movie m ON m.movie_id = e.movie_id
WHERE e.idvscore IS NOT NULL AND e.date BETWEEN m.reldate - INTERVAL 7 DAY AND m.reldate + INTERVAL 3 DAY
GROUP BY m.url
