-- Per film, user reviewers with a review from 7 days before to 3 days after release, after day 3 up to day 28, and in both.
WITH per_reviewer AS (
    SELECT m.url, u.reviewer,
        max(CASE WHEN datediff('day', m.reldate, u.datep) BETWEEN -7 AND 3 THEN 1 ELSE 0 END) AS r,
        max(CASE WHEN datediff('day', m.reldate, u.datep) > 3 AND datediff('day', m.reldate, u.datep) <= 28 THEN 1 ELSE 0 END) AS s
    FROM user_reviews u JOIN movie m ON m.movie_id = u.movie_id
    GROUP BY m.url, u.reviewer
)
SELECT url, CAST(sum(r) AS BIGINT) AS release_reviewers, CAST(sum(s) AS BIGINT) AS sustaining_reviewers,
    CAST(sum(r * s) AS BIGINT) AS both_windows
FROM per_reviewer
GROUP BY url
HAVING sum(r) > 0 OR sum(s) > 0
