-- Listwise Pearson matrices of the opening and the sustaining block of the hypothesis-3 dataset.
WITH opening AS (
    SELECT movie_id, criticscore_mean, log_theatre_count, log_opening_weekend_revenue, log_production_budget
    FROM h3_dataset
    WHERE criticscore_mean IS NOT NULL AND log_theatre_count IS NOT NULL
      AND log_opening_weekend_revenue IS NOT NULL AND log_production_budget IS NOT NULL
),
sustaining AS (
    SELECT movie_id, userscore_mean, log_avg_run_per_theatre, log_mult_after_opening, log_production_budget
    FROM h3_dataset
    WHERE userscore_mean IS NOT NULL AND log_avg_run_per_theatre IS NOT NULL
      AND log_mult_after_opening IS NOT NULL AND log_production_budget IS NOT NULL
),
vals AS (
    SELECT 'opening' AS block, * FROM (UNPIVOT opening ON criticscore_mean, log_theatre_count,
        log_opening_weekend_revenue, log_production_budget INTO NAME name VALUE val)
    UNION ALL
    SELECT 'sustaining', * FROM (UNPIVOT sustaining ON userscore_mean, log_avg_run_per_theatre,
        log_mult_after_opening, log_production_budget INTO NAME name VALUE val)
),
cells AS (
    SELECT a.block, a.name AS col_x, b.name AS col_y, regr_count(b.val, a.val) AS n,
        regr_sxx(b.val, a.val) AS sxx, regr_syy(b.val, a.val) AS syy, regr_sxy(b.val, a.val) AS sxy
    FROM vals a JOIN vals b ON a.block = b.block AND a.movie_id = b.movie_id
    GROUP BY a.block, a.name, b.name
),
names AS (
    SELECT * FROM (VALUES ('opening', 'criticscore_mean'), ('opening', 'log_theatre_count'),
        ('opening', 'log_opening_weekend_revenue'), ('opening', 'log_production_budget'),
        ('sustaining', 'userscore_mean'), ('sustaining', 'log_avg_run_per_theatre'),
        ('sustaining', 'log_mult_after_opening'), ('sustaining', 'log_production_budget')) t(block, name)
)
SELECT a.block, a.name AS col_x, b.name AS col_y,
    CAST(coalesce(c.n, (SELECT count(*) FROM opening WHERE a.block = 'opening')
                      + (SELECT count(*) FROM sustaining WHERE a.block = 'sustaining')) AS BIGINT) AS n,
    CASE WHEN c.n >= 2 AND c.sxx > 0 AND c.syy > 0
         THEN greatest(-1.0, least(1.0, c.sxy / sqrt(c.sxx * c.syy))) END AS r
FROM names a JOIN names b ON a.block = b.block
LEFT JOIN cells c ON c.block = a.block AND c.col_x = a.name AND c.col_y = b.name
