-- Reviews, scored reviews and mean score per film, kind and day relative to release.
WITH reviews AS (
    SELECT movie_id, 'critic' AS kind, date AS day, idvscore FROM expert_reviews
    UNION ALL
    SELECT movie_id, 'user', datep, idvscore FROM user_reviews
)
SELECT m.url, r.kind, CAST(datediff('day', m.reldate, r.day) AS INTEGER) AS day_offset,
    CAST(count(*) AS BIGINT) AS reviews, CAST(count(r.idvscore) AS BIGINT) AS scored,
    avg(r.idvscore) AS mean_score
FROM reviews r JOIN movie m ON m.movie_id = r.movie_id
GROUP BY m.url, r.kind, datediff('day', m.reldate, r.day)
