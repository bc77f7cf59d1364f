-- Per genre of the metadata genre lists: films, and the mean over films of the release-window critic and user means.
WITH items AS (
    SELECT DISTINCT url, trim(g, ' ') AS genre
    FROM (SELECT url, unnest(string_split(genre, ',')) AS g FROM metaclean_raw
          WHERE url IS NOT NULL AND genre IS NOT NULL) split_genres
    WHERE trim(g, ' ') <> ''
),
films AS (
    SELECT m.movie_id, i.genre FROM items i JOIN movie m ON m.url = i.url
)
SELECT f.genre, CAST(count(*) AS BIGINT) AS films,
    CAST(count(c.criticscore_mean) AS BIGINT) AS films_with_critic_mean, avg(c.criticscore_mean) AS mean_critic_score,
    CAST(count(u.userscore_mean) AS BIGINT) AS films_with_user_mean, avg(u.userscore_mean) AS mean_user_score
FROM films f
LEFT JOIN critic_window_scores c ON c.movie_id = f.movie_id
LEFT JOIN user_window_scores u ON u.movie_id = f.movie_id
GROUP BY f.genre
