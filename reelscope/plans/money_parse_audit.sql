-- Distinct money texts that the money rule cannot read or reads lossily.
WITH cells AS (
    SELECT 'international_box_office' AS column_name, international_box_office AS raw FROM box_office_raw
    UNION ALL
    SELECT 'domestic_box_office' AS column_name, domestic_box_office AS raw FROM box_office_raw
    UNION ALL
    SELECT 'worldwide_box_office' AS column_name, worldwide_box_office AS raw FROM box_office_raw
    UNION ALL
    SELECT 'production_budget' AS column_name, production_budget AS raw FROM box_office_raw
    UNION ALL
    SELECT 'opening_weekend' AS column_name, opening_weekend AS raw FROM box_office_raw
    UNION ALL
    SELECT 'avg_run_per_theatre' AS column_name, avg_run_per_theatre AS raw FROM box_office_raw
),
counted AS (
    SELECT column_name, raw, CAST(count(*) AS BIGINT) AS rows FROM cells
    WHERE raw IS NOT NULL AND upper(trim(raw, ' ')) NOT IN ('', 'NULL')
    GROUP BY column_name, raw
),
judged AS (
    SELECT column_name, raw, try_cast(nullif(regexp_replace(raw, '[^0-9.\-]', '', 'g'), '') AS DECIMAL(14,2)) AS parsed, rows FROM counted
)
SELECT column_name, raw,
    CASE WHEN parsed IS NULL THEN 'unreadable' WHEN regexp_matches(raw, '[\pL()]') THEN 'lossy' END AS issue,
    parsed, rows
FROM judged
WHERE parsed IS NULL OR regexp_matches(raw, '[\pL()]')
