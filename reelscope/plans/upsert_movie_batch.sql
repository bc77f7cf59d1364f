-- The film table after applying the later metadata batch by url.
WITH batch AS (
    SELECT DISTINCT url, title, reldate FROM (
        SELECT url, title, CASE
            WHEN regexp_matches(trim(reldate, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(reldate, ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(trim(reldate, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(reldate, ' '), '%d/%m/%Y') AS DATE)
            WHEN regexp_matches(trim(reldate, ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(trim(reldate, ' '), '%d-%m-%Y') AS DATE)
            WHEN regexp_matches(trim(reldate, ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$') THEN CAST(try_strptime(replace(trim(reldate, ' '), ',', ''), '%b %d %Y') AS DATE)
        END AS reldate FROM metaclean_delta
        WHERE url IS NOT NULL AND url <> '' AND title IS NOT NULL AND title <> '' AND reldate IS NOT NULL AND reldate <> ''
    ) WHERE reldate IS NOT NULL
),
kept AS (
    SELECT m.movie_id, m.url, coalesce(b.title, m.title) AS title,
        CASE WHEN b.url IS NOT NULL THEN b.reldate ELSE m.reldate END AS reldate
    FROM movie m LEFT JOIN batch b ON b.url = m.url
),
added AS (
    SELECT (SELECT max(movie_id) FROM movie) + CAST(row_number() OVER (ORDER BY b.url) AS BIGINT) AS movie_id,
        b.url, b.title, b.reldate
    FROM batch b WHERE b.url NOT IN (SELECT url FROM movie)
)
SELECT movie_id, url, title, reldate FROM kept
UNION ALL
SELECT movie_id, url, title, reldate FROM added
