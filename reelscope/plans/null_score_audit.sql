-- Rows, rows without a usable score and unreadable text scores per review export.
SELECT 'expert_reviews_wide' AS table_name, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE idvscore IS NULL) AS BIGINT) AS null_scores, CAST(0 AS BIGINT) AS unreadable
FROM expert_reviews_wide
UNION ALL
SELECT 'userreviews_raw', count(*), count(*) FILTER (WHERE idvscore IS NULL OR trim(idvscore, ' ') = ''),
    count(*) FILTER (WHERE idvscore IS NOT NULL AND trim(idvscore, ' ') <> '' AND NOT regexp_matches(trim(idvscore, ' '), '^[+-]?[0-9]+$'))
FROM userreviews_raw
UNION ALL
SELECT 'expertreviews_raw', count(*), count(*) FILTER (WHERE idvscore IS NULL OR trim(idvscore, ' ') = ''),
    count(*) FILTER (WHERE idvscore IS NOT NULL AND trim(idvscore, ' ') <> '' AND NOT regexp_matches(trim(idvscore, ' '), '^[+-]?[0-9]+$'))
FROM expertreviews_raw
