SELECT movie_id, url, title, reldate FROM movie
