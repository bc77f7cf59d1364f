-- Films with five positive opening and run measures, window review means, the multiplier and five logs.
WITH base AS (
    SELECT m.movie_id, m.url, m.title, m.reldate, d.theatre_count, d.opening_weekend_revenue,
        p.production_budget, p.worldwide_box_office, d.avg_run_per_theatre
    FROM movie m
    JOIN distribution d ON d.movie_id = m.movie_id
    JOIN performance p ON p.movie_id = m.movie_id
    WHERE d.theatre_count IS NOT NULL AND d.opening_weekend_revenue IS NOT NULL
      AND p.production_budget IS NOT NULL AND p.worldwide_box_office IS NOT NULL
      AND p.opening_weekend_revenue IS NOT NULL
      AND d.theatre_count > 0 AND d.opening_weekend_revenue > 0 AND p.production_budget > 0
      AND d.avg_run_per_theatre > 0 AND p.worldwide_box_office > 0
)
SELECT b.movie_id, b.url, b.title, b.reldate, b.theatre_count, b.opening_weekend_revenue, b.production_budget,
    b.worldwide_box_office, b.avg_run_per_theatre, c.criticscore_mean, c.critics_n, u.userscore_mean, u.users_n,
    CAST(b.worldwide_box_office AS DOUBLE) / CAST(b.opening_weekend_revenue AS DOUBLE) AS mult_after_opening,
    ln(CAST(b.theatre_count AS DOUBLE)) AS log_theatre_count,
    ln(CAST(b.opening_weekend_revenue AS DOUBLE)) AS log_opening_weekend_revenue,
    ln(CAST(b.production_budget AS DOUBLE)) AS log_production_budget,
    ln(CAST(b.avg_run_per_theatre AS DOUBLE)) AS log_avg_run_per_theatre,
    ln(CAST(b.worldwide_box_office AS DOUBLE) / CAST(b.opening_weekend_revenue AS DOUBLE)) AS log_mult_after_opening
FROM base b
LEFT JOIN critic_window_scores c ON c.movie_id = b.movie_id
LEFT JOIN user_window_scores u ON u.movie_id = b.movie_id
