-- Size of the hypothesis-3 dataset and how many films have each window mean.
SELECT CAST(count(*) AS BIGINT) AS rows,
    CAST(count(criticscore_mean) AS BIGINT) AS with_critic_mean,
    CAST(count(userscore_mean) AS BIGINT) AS with_user_mean,
    CAST(count(*) FILTER (WHERE criticscore_mean IS NOT NULL AND userscore_mean IS NOT NULL) AS BIGINT) AS with_both
FROM h3_dataset
