SELECT expert_review_id, movie_id, url, reviewer, reviewer_normalized, date, idvscore FROM expert_reviews
