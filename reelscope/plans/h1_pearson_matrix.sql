-- Pearson matrix of the four budget variables, pairwise deletion, r and r rounded half to even.
WITH budget AS (
    SELECT p.movie_id,
        CAST(p.production_budget AS DOUBLE) AS production_budget,
        CAST(d.theatre_count AS DOUBLE) AS theatre_count,
        CAST(coalesce(d.opening_weekend_revenue, p.opening_weekend_revenue) AS DOUBLE) AS opening_weekend_revenue,
        CAST(d.avg_run_per_theatre AS DOUBLE) AS avg_run_per_theatre
    FROM performance p JOIN distribution d ON d.movie_id = p.movie_id
),
kept AS (
    SELECT * FROM budget
    WHERE production_budget IS NOT NULL
      AND (theatre_count IS NOT NULL OR opening_weekend_revenue IS NOT NULL OR avg_run_per_theatre IS NOT NULL)
),
vals AS (
    UNPIVOT kept ON production_budget, theatre_count, opening_weekend_revenue, avg_run_per_theatre
    INTO NAME name VALUE val
),
pairs AS (
    SELECT a.name AS col_x, b.name AS col_y, a.val AS x, b.val AS y
    FROM vals a JOIN vals b ON a.movie_id = b.movie_id
),
cells AS (
    SELECT col_x, col_y, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
    FROM pairs GROUP BY col_x, col_y
),
names AS (
    SELECT * FROM (VALUES ('production_budget'), ('theatre_count'), ('opening_weekend_revenue'), ('avg_run_per_theatre')) t(name)
),
matrix AS (
    SELECT a.name AS col_x, b.name AS col_y, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
        CASE WHEN c.n >= 2 AND c.sxx > 0 AND c.syy > 0
             THEN greatest(-1.0, least(1.0, c.sxy / sqrt(c.sxx * c.syy))) END AS r
    FROM names a CROSS JOIN names b
    LEFT JOIN cells c ON c.col_x = a.name AND c.col_y = b.name
)
SELECT col_x, col_y, n, r, round_even(r, 3) AS r3 FROM matrix
