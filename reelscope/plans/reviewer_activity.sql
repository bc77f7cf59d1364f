-- Activity of each normalised critic over the loaded critic reviews.
SELECT reviewer_normalized, CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT movie_id) AS BIGINT) AS films,
    CAST(count(idvscore) AS BIGINT) AS scored, avg(idvscore) AS mean_score,
    min(date) AS first_date, max(date) AS last_date
FROM expert_reviews
GROUP BY reviewer_normalized
