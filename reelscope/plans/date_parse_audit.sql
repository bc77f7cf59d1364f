-- Distinct non-blank date texts the load date rule cannot read, per table and column.
SELECT 'metaclean_raw' AS table_name, 'reldate' AS column_name, "reldate" AS raw, CAST(count(*) AS BIGINT) AS rows
FROM metaclean_raw
WHERE "reldate" IS NOT NULL AND trim("reldate", ' ') <> '' AND (CASE
            WHEN regexp_matches(trim("reldate", ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim("reldate", ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(trim("reldate", ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim("reldate", ' '), '%d/%m/%Y') AS DATE)
            WHEN regexp_matches(trim("reldate", ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(trim("reldate", ' '), '%d-%m-%Y') AS DATE)
            WHEN regexp_matches(trim("reldate", ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$') THEN CAST(try_strptime(replace(trim("reldate", ' '), ',', ''), '%b %d %Y') AS DATE)
        END) IS NULL
GROUP BY "reldate"
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'reldate' AS column_name, "reldate" AS raw, CAST(count(*) AS BIGINT) AS rows
FROM metaclean_delta
WHERE "reldate" IS NOT NULL AND trim("reldate", ' ') <> '' AND (CASE
            WHEN regexp_matches(trim("reldate", ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim("reldate", ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(trim("reldate", ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim("reldate", ' '), '%d/%m/%Y') AS DATE)
            WHEN regexp_matches(trim("reldate", ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(trim("reldate", ' '), '%d-%m-%Y') AS DATE)
            WHEN regexp_matches(trim("reldate", ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$') THEN CAST(try_strptime(replace(trim("reldate", ' '), ',', ''), '%b %d %Y') AS DATE)
        END) IS NULL
GROUP BY "reldate"
UNION ALL
SELECT 'box_office_raw' AS table_name, 'date_normalized' AS column_name, "date_normalized" AS raw, CAST(count(*) AS BIGINT) AS rows
FROM box_office_raw
WHERE "date_normalized" IS NOT NULL AND trim("date_normalized", ' ') <> '' AND (CASE
            WHEN regexp_matches(trim("date_normalized", ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim("date_normalized", ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(trim("date_normalized", ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim("date_normalized", ' '), '%d/%m/%Y') AS DATE)
            WHEN regexp_matches(trim("date_normalized", ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(trim("date_normalized", ' '), '%d-%m-%Y') AS DATE)
            WHEN regexp_matches(trim("date_normalized", ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$') THEN CAST(try_strptime(replace(trim("date_normalized", ' '), ',', ''), '%b %d %Y') AS DATE)
        END) IS NULL
GROUP BY "date_normalized"
UNION ALL
SELECT 'userreviews_raw' AS table_name, 'dateP' AS column_name, "dateP" AS raw, CAST(count(*) AS BIGINT) AS rows
FROM userreviews_raw
WHERE "dateP" IS NOT NULL AND trim("dateP", ' ') <> '' AND (CASE
            WHEN regexp_matches(trim("dateP", ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim("dateP", ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(trim("dateP", ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim("dateP", ' '), '%d/%m/%Y') AS DATE)
            WHEN regexp_matches(trim("dateP", ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(trim("dateP", ' '), '%d-%m-%Y') AS DATE)
            WHEN regexp_matches(trim("dateP", ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$') THEN CAST(try_strptime(replace(trim("dateP", ' '), ',', ''), '%b %d %Y') AS DATE)
        END) IS NULL
GROUP BY "dateP"
UNION ALL
SELECT 'expertreviews_raw' AS table_name, 'date_normalized' AS column_name, "date_normalized" AS raw, CAST(count(*) AS BIGINT) AS rows
FROM expertreviews_raw
WHERE "date_normalized" IS NOT NULL AND trim("date_normalized", ' ') <> '' AND (CASE
            WHEN regexp_matches(trim("date_normalized", ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim("date_normalized", ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(trim("date_normalized", ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim("date_normalized", ' '), '%d/%m/%Y') AS DATE)
            WHEN regexp_matches(trim("date_normalized", ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(trim("date_normalized", ' '), '%d-%m-%Y') AS DATE)
            WHEN regexp_matches(trim("date_normalized", ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$') THEN CAST(try_strptime(replace(trim("date_normalized", ' '), ',', ''), '%b %d %Y') AS DATE)
        END) IS NULL
GROUP BY "date_normalized"