-- Films released per week (weeks start on Monday) and their opening revenue, distribution value else performance value.
WITH films AS (
    SELECT CAST(date_trunc('week', m.reldate) AS DATE) AS release_week,
        coalesce(d.opening_weekend_revenue, p.opening_weekend_revenue) AS opening
    FROM movie m
    LEFT JOIN distribution d ON d.movie_id = m.movie_id
    LEFT JOIN performance p ON p.movie_id = m.movie_id
)
SELECT release_week, CAST(count(*) AS BIGINT) AS films, CAST(count(opening) AS BIGINT) AS films_with_opening,
    sum(opening) AS total_opening, avg(CAST(opening AS DOUBLE)) AS mean_opening
FROM films
GROUP BY release_week
