-- Opening-block variables ranked by absolute listwise correlation with critic score.
WITH opening AS (
    SELECT criticscore_mean, log_theatre_count, log_opening_weekend_revenue, log_production_budget
    FROM h3_dataset
    WHERE criticscore_mean IS NOT NULL AND log_theatre_count IS NOT NULL
      AND log_opening_weekend_revenue IS NOT NULL AND log_production_budget IS NOT NULL
),
cells AS (
    SELECT 'log_theatre_count' AS variable, regr_count(log_theatre_count, criticscore_mean) AS n,
        regr_sxx(log_theatre_count, criticscore_mean) AS sxx, regr_syy(log_theatre_count, criticscore_mean) AS syy,
        regr_sxy(log_theatre_count, criticscore_mean) AS sxy FROM opening
    UNION ALL
    SELECT 'log_opening_weekend_revenue', regr_count(log_opening_weekend_revenue, criticscore_mean),
        regr_sxx(log_opening_weekend_revenue, criticscore_mean), regr_syy(log_opening_weekend_revenue, criticscore_mean),
        regr_sxy(log_opening_weekend_revenue, criticscore_mean) FROM opening
    UNION ALL
    SELECT 'log_production_budget', regr_count(log_production_budget, criticscore_mean),
        regr_sxx(log_production_budget, criticscore_mean), regr_syy(log_production_budget, criticscore_mean),
        regr_sxy(log_production_budget, criticscore_mean) FROM opening
),
scored AS (
    SELECT variable, abs(CASE WHEN n >= 2 AND sxx > 0 AND syy > 0
        THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END) AS abs_r
    FROM cells
)
SELECT CAST(row_number() OVER (ORDER BY abs_r DESC NULLS LAST, variable) AS INTEGER) AS rank, variable, abs_r
FROM scored
