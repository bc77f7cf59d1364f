-- Mean distance of each normalised critic's scores from the films' mean critic scores.
WITH scored AS (SELECT * FROM expert_reviews WHERE idvscore IS NOT NULL),
film_mean AS (SELECT movie_id, avg(idvscore) AS film_mean FROM scored GROUP BY movie_id)
SELECT s.reviewer_normalized, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT s.movie_id) AS BIGINT) AS films,
    avg(s.idvscore - f.film_mean) AS bias
FROM scored s JOIN film_mean f ON f.movie_id = s.movie_id
GROUP BY s.reviewer_normalized
