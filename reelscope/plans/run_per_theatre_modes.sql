-- Five definitions of run per theatre, per film in both sales tables.
SELECT d.url, CAST(d.avg_run_per_theatre AS DOUBLE) AS stored,
    CASE WHEN d.theatre_count <> 0 THEN CAST(coalesce(d.opening_weekend_revenue, p.opening_weekend_revenue) AS DOUBLE) / d.theatre_count END AS coalesced_per_theatre,
    CASE WHEN d.theatre_count <> 0 THEN CAST(p.opening_weekend_revenue AS DOUBLE) / d.theatre_count END AS performance_per_theatre,
    CASE WHEN d.theatre_count <> 0 THEN CAST(d.opening_weekend_revenue AS DOUBLE) / d.theatre_count END AS distribution_per_theatre,
    CASE WHEN d.theatre_count <> 0 THEN CAST(p.worldwide_box_office AS DOUBLE) / d.theatre_count END AS worldwide_per_theatre
FROM distribution d JOIN performance p ON p.movie_id = d.movie_id
