SELECT movie_id, url, opening_weekend_revenue, theatre_count, avg_run_per_theatre FROM distribution
