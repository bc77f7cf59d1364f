-- Qualifying rows that find no film, per source.
WITH users AS (SELECT url FROM user_review_rows WHERE datep IS NOT NULL),
critics AS (SELECT url FROM expert_review_rows WHERE date IS NOT NULL),
perf AS (SELECT title, reldate FROM performance_rows WHERE reldate IS NOT NULL),
dist AS (SELECT title, reldate FROM distribution_rows WHERE reldate IS NOT NULL),
films AS (SELECT DISTINCT url, title, reldate FROM movie)
SELECT 'userreviews_raw' AS source, CAST(count(*) AS BIGINT) AS qualifying,
    CAST(count(*) FILTER (WHERE u.url NOT IN (SELECT url FROM films)) AS BIGINT) AS orphan_rows,
    CAST(count(DISTINCT u.url) FILTER (WHERE u.url NOT IN (SELECT url FROM films)) AS BIGINT) AS orphan_keys
FROM users u
UNION ALL
SELECT 'expertreviews_raw', count(*), count(*) FILTER (WHERE c.url NOT IN (SELECT url FROM films)),
    count(DISTINCT c.url) FILTER (WHERE c.url NOT IN (SELECT url FROM films))
FROM critics c
UNION ALL
SELECT 'box_office_raw/performance', count(*), count(*) FILTER (WHERE f.url IS NULL),
    count(DISTINCT (p.title, p.reldate)) FILTER (WHERE f.url IS NULL)
FROM perf p LEFT JOIN films f ON f.title = p.title AND f.reldate = p.reldate
UNION ALL
SELECT 'box_office_raw/distribution', count(*), count(*) FILTER (WHERE f.url IS NULL),
    count(DISTINCT (d.title, d.reldate)) FILTER (WHERE f.url IS NULL)
FROM dist d LEFT JOIN films f ON f.title = d.title AND f.reldate = d.reldate
