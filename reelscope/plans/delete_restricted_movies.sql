-- Films released before 2006 with the number of fact rows that reference them.
WITH refs AS (
    SELECT movie_id, count(*) AS n FROM (
        SELECT movie_id FROM performance UNION ALL SELECT movie_id FROM distribution
        UNION ALL SELECT movie_id FROM user_reviews UNION ALL SELECT movie_id FROM expert_reviews
    ) GROUP BY movie_id
)
SELECT m.url, CAST(coalesce(r.n, 0) AS BIGINT) AS referencing_rows, coalesce(r.n, 0) = 0 AS deleted
FROM movie m LEFT JOIN refs r ON r.movie_id = m.movie_id
WHERE m.reldate < DATE '2006-01-01'
