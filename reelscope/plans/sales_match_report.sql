-- For every sales row: reaches performance, reaches distribution, or misses only by title case or spaces.
WITH rows_ AS (
    SELECT title, date_normalized, CASE WHEN regexp_matches(date_normalized, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(date_normalized, '%d/%m/%Y') AS DATE) END AS strict_date,
        CASE
            WHEN regexp_matches(trim(date_normalized, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(date_normalized, ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(trim(date_normalized, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(date_normalized, ' '), '%d/%m/%Y') AS DATE)
            WHEN regexp_matches(trim(date_normalized, ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(trim(date_normalized, ' '), '%d-%m-%Y') AS DATE)
            WHEN regexp_matches(trim(date_normalized, ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$') THEN CAST(try_strptime(replace(trim(date_normalized, ' '), ',', ''), '%b %d %Y') AS DATE)
        END AS any_date, lower(regexp_replace(title, '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')) AS loose
    FROM box_office_raw
),
exact AS (SELECT DISTINCT title, reldate FROM movie),
loose_films AS (SELECT DISTINCT lower(regexp_replace(title, '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')) AS loose, reldate FROM movie),
flags AS (
    SELECT r.title, r.date_normalized,
        EXISTS (SELECT 1 FROM exact e WHERE e.title = r.title AND e.reldate = r.strict_date) AS to_performance,
        EXISTS (SELECT 1 FROM exact e WHERE e.title = r.title AND e.reldate = r.any_date) AS to_distribution,
        EXISTS (SELECT 1 FROM loose_films l WHERE l.loose = r.loose AND l.reldate = r.any_date) AS near
    FROM rows_ r
)
SELECT title, date_normalized, to_performance, to_distribution,
    (NOT to_performance AND NOT to_distribution AND near) AS near_miss
FROM flags
