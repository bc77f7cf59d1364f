SELECT movie_id, url, production_budget, worldwide_box_office, opening_weekend_revenue FROM performance
