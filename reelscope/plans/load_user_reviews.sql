SELECT review_id, movie_id, url, reviewer, datep, idvscore FROM user_reviews
