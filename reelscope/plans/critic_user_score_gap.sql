-- Release-window critic mean on a ten-point scale against the sustaining-window user mean.
SELECT c.url, c.criticscore_mean / 10.0 AS critic_mean_10, u.userscore_mean,
    c.criticscore_mean / 10.0 - u.userscore_mean AS gap, c.critics_n, u.users_n
FROM critic_window_scores c JOIN user_window_scores u ON u.movie_id = c.movie_id
