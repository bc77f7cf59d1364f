-- Column profile of the hypothesis-3 dataset.
SELECT 'theatre_count' AS column_name, CAST(count(theatre_count) AS BIGINT) AS value_count, avg(CAST(theatre_count AS DOUBLE)) AS mean,
    CASE WHEN count(theatre_count) >= 2 THEN stddev_samp(CAST(theatre_count AS DOUBLE)) END AS std, min(CAST(theatre_count AS DOUBLE)) AS min,
    quantile_cont(CAST(theatre_count AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(theatre_count AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(theatre_count AS DOUBLE), 0.75) AS q75, max(CAST(theatre_count AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'opening_weekend_revenue' AS column_name, CAST(count(opening_weekend_revenue) AS BIGINT) AS value_count, avg(CAST(opening_weekend_revenue AS DOUBLE)) AS mean,
    CASE WHEN count(opening_weekend_revenue) >= 2 THEN stddev_samp(CAST(opening_weekend_revenue AS DOUBLE)) END AS std, min(CAST(opening_weekend_revenue AS DOUBLE)) AS min,
    quantile_cont(CAST(opening_weekend_revenue AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(opening_weekend_revenue AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(opening_weekend_revenue AS DOUBLE), 0.75) AS q75, max(CAST(opening_weekend_revenue AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'production_budget' AS column_name, CAST(count(production_budget) AS BIGINT) AS value_count, avg(CAST(production_budget AS DOUBLE)) AS mean,
    CASE WHEN count(production_budget) >= 2 THEN stddev_samp(CAST(production_budget AS DOUBLE)) END AS std, min(CAST(production_budget AS DOUBLE)) AS min,
    quantile_cont(CAST(production_budget AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(production_budget AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(production_budget AS DOUBLE), 0.75) AS q75, max(CAST(production_budget AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'worldwide_box_office' AS column_name, CAST(count(worldwide_box_office) AS BIGINT) AS value_count, avg(CAST(worldwide_box_office AS DOUBLE)) AS mean,
    CASE WHEN count(worldwide_box_office) >= 2 THEN stddev_samp(CAST(worldwide_box_office AS DOUBLE)) END AS std, min(CAST(worldwide_box_office AS DOUBLE)) AS min,
    quantile_cont(CAST(worldwide_box_office AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(worldwide_box_office AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(worldwide_box_office AS DOUBLE), 0.75) AS q75, max(CAST(worldwide_box_office AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'avg_run_per_theatre' AS column_name, CAST(count(avg_run_per_theatre) AS BIGINT) AS value_count, avg(CAST(avg_run_per_theatre AS DOUBLE)) AS mean,
    CASE WHEN count(avg_run_per_theatre) >= 2 THEN stddev_samp(CAST(avg_run_per_theatre AS DOUBLE)) END AS std, min(CAST(avg_run_per_theatre AS DOUBLE)) AS min,
    quantile_cont(CAST(avg_run_per_theatre AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(avg_run_per_theatre AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(avg_run_per_theatre AS DOUBLE), 0.75) AS q75, max(CAST(avg_run_per_theatre AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'criticscore_mean' AS column_name, CAST(count(criticscore_mean) AS BIGINT) AS value_count, avg(CAST(criticscore_mean AS DOUBLE)) AS mean,
    CASE WHEN count(criticscore_mean) >= 2 THEN stddev_samp(CAST(criticscore_mean AS DOUBLE)) END AS std, min(CAST(criticscore_mean AS DOUBLE)) AS min,
    quantile_cont(CAST(criticscore_mean AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(criticscore_mean AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(criticscore_mean AS DOUBLE), 0.75) AS q75, max(CAST(criticscore_mean AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'critics_n' AS column_name, CAST(count(critics_n) AS BIGINT) AS value_count, avg(CAST(critics_n AS DOUBLE)) AS mean,
    CASE WHEN count(critics_n) >= 2 THEN stddev_samp(CAST(critics_n AS DOUBLE)) END AS std, min(CAST(critics_n AS DOUBLE)) AS min,
    quantile_cont(CAST(critics_n AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(critics_n AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(critics_n AS DOUBLE), 0.75) AS q75, max(CAST(critics_n AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'userscore_mean' AS column_name, CAST(count(userscore_mean) AS BIGINT) AS value_count, avg(CAST(userscore_mean AS DOUBLE)) AS mean,
    CASE WHEN count(userscore_mean) >= 2 THEN stddev_samp(CAST(userscore_mean AS DOUBLE)) END AS std, min(CAST(userscore_mean AS DOUBLE)) AS min,
    quantile_cont(CAST(userscore_mean AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(userscore_mean AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(userscore_mean AS DOUBLE), 0.75) AS q75, max(CAST(userscore_mean AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'users_n' AS column_name, CAST(count(users_n) AS BIGINT) AS value_count, avg(CAST(users_n AS DOUBLE)) AS mean,
    CASE WHEN count(users_n) >= 2 THEN stddev_samp(CAST(users_n AS DOUBLE)) END AS std, min(CAST(users_n AS DOUBLE)) AS min,
    quantile_cont(CAST(users_n AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(users_n AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(users_n AS DOUBLE), 0.75) AS q75, max(CAST(users_n AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'mult_after_opening' AS column_name, CAST(count(mult_after_opening) AS BIGINT) AS value_count, avg(CAST(mult_after_opening AS DOUBLE)) AS mean,
    CASE WHEN count(mult_after_opening) >= 2 THEN stddev_samp(CAST(mult_after_opening AS DOUBLE)) END AS std, min(CAST(mult_after_opening AS DOUBLE)) AS min,
    quantile_cont(CAST(mult_after_opening AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(mult_after_opening AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(mult_after_opening AS DOUBLE), 0.75) AS q75, max(CAST(mult_after_opening AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'log_theatre_count' AS column_name, CAST(count(log_theatre_count) AS BIGINT) AS value_count, avg(CAST(log_theatre_count AS DOUBLE)) AS mean,
    CASE WHEN count(log_theatre_count) >= 2 THEN stddev_samp(CAST(log_theatre_count AS DOUBLE)) END AS std, min(CAST(log_theatre_count AS DOUBLE)) AS min,
    quantile_cont(CAST(log_theatre_count AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(log_theatre_count AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(log_theatre_count AS DOUBLE), 0.75) AS q75, max(CAST(log_theatre_count AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'log_opening_weekend_revenue' AS column_name, CAST(count(log_opening_weekend_revenue) AS BIGINT) AS value_count, avg(CAST(log_opening_weekend_revenue AS DOUBLE)) AS mean,
    CASE WHEN count(log_opening_weekend_revenue) >= 2 THEN stddev_samp(CAST(log_opening_weekend_revenue AS DOUBLE)) END AS std, min(CAST(log_opening_weekend_revenue AS DOUBLE)) AS min,
    quantile_cont(CAST(log_opening_weekend_revenue AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(log_opening_weekend_revenue AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(log_opening_weekend_revenue AS DOUBLE), 0.75) AS q75, max(CAST(log_opening_weekend_revenue AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'log_production_budget' AS column_name, CAST(count(log_production_budget) AS BIGINT) AS value_count, avg(CAST(log_production_budget AS DOUBLE)) AS mean,
    CASE WHEN count(log_production_budget) >= 2 THEN stddev_samp(CAST(log_production_budget AS DOUBLE)) END AS std, min(CAST(log_production_budget AS DOUBLE)) AS min,
    quantile_cont(CAST(log_production_budget AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(log_production_budget AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(log_production_budget AS DOUBLE), 0.75) AS q75, max(CAST(log_production_budget AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'log_avg_run_per_theatre' AS column_name, CAST(count(log_avg_run_per_theatre) AS BIGINT) AS value_count, avg(CAST(log_avg_run_per_theatre AS DOUBLE)) AS mean,
    CASE WHEN count(log_avg_run_per_theatre) >= 2 THEN stddev_samp(CAST(log_avg_run_per_theatre AS DOUBLE)) END AS std, min(CAST(log_avg_run_per_theatre AS DOUBLE)) AS min,
    quantile_cont(CAST(log_avg_run_per_theatre AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(log_avg_run_per_theatre AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(log_avg_run_per_theatre AS DOUBLE), 0.75) AS q75, max(CAST(log_avg_run_per_theatre AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'log_mult_after_opening' AS column_name, CAST(count(log_mult_after_opening) AS BIGINT) AS value_count, avg(CAST(log_mult_after_opening AS DOUBLE)) AS mean,
    CASE WHEN count(log_mult_after_opening) >= 2 THEN stddev_samp(CAST(log_mult_after_opening AS DOUBLE)) END AS std, min(CAST(log_mult_after_opening AS DOUBLE)) AS min,
    quantile_cont(CAST(log_mult_after_opening AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(log_mult_after_opening AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(log_mult_after_opening AS DOUBLE), 0.75) AS q75, max(CAST(log_mult_after_opening AS DOUBLE)) AS max,
    CAST(NULL AS BIGINT) AS unique_values, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM h3_dataset
UNION ALL
SELECT 'url', (SELECT count(url) FROM h3_dataset), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT count(DISTINCT url) FROM h3_dataset),
    (SELECT min(v) FROM (SELECT CAST(url AS VARCHAR) AS v, count(*) AS n FROM h3_dataset WHERE url IS NOT NULL GROUP BY 1)
        WHERE n = (SELECT max(n) FROM (SELECT count(*) AS n FROM h3_dataset WHERE url IS NOT NULL GROUP BY url))),
    (SELECT max(n) FROM (SELECT count(*) AS n FROM h3_dataset WHERE url IS NOT NULL GROUP BY url))
UNION ALL
SELECT 'title', (SELECT count(title) FROM h3_dataset), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT count(DISTINCT title) FROM h3_dataset),
    (SELECT min(v) FROM (SELECT CAST(title AS VARCHAR) AS v, count(*) AS n FROM h3_dataset WHERE title IS NOT NULL GROUP BY 1)
        WHERE n = (SELECT max(n) FROM (SELECT count(*) AS n FROM h3_dataset WHERE title IS NOT NULL GROUP BY title))),
    (SELECT max(n) FROM (SELECT count(*) AS n FROM h3_dataset WHERE title IS NOT NULL GROUP BY title))
UNION ALL
SELECT 'reldate', (SELECT count(reldate) FROM h3_dataset), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT count(DISTINCT reldate) FROM h3_dataset),
    (SELECT min(v) FROM (SELECT CAST(reldate AS VARCHAR) AS v, count(*) AS n FROM h3_dataset WHERE reldate IS NOT NULL GROUP BY 1)
        WHERE n = (SELECT max(n) FROM (SELECT count(*) AS n FROM h3_dataset WHERE reldate IS NOT NULL GROUP BY reldate))),
    (SELECT max(n) FROM (SELECT count(*) AS n FROM h3_dataset WHERE reldate IS NOT NULL GROUP BY reldate))
