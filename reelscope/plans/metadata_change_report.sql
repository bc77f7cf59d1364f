-- Per url of the later metadata batch: how the upsert would change the film table.
WITH batch AS (
    SELECT DISTINCT url, title, reldate FROM (
        SELECT url, title,
            CASE
                WHEN regexp_matches(trim(reldate, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                    THEN CAST(try_strptime(trim(reldate, ' '), '%Y-%m-%d') AS DATE)
                WHEN regexp_matches(trim(reldate, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                    THEN CAST(try_strptime(trim(reldate, ' '), '%d/%m/%Y') AS DATE)
                WHEN regexp_matches(trim(reldate, ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
                    THEN CAST(try_strptime(trim(reldate, ' '), '%d-%m-%Y') AS DATE)
                WHEN regexp_matches(trim(reldate, ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$')
                    THEN CAST(try_strptime(replace(trim(reldate, ' '), ',', ''), '%b %d %Y') AS DATE)
            END AS reldate
        FROM metaclean_delta
        WHERE url IS NOT NULL AND url <> '' AND title IS NOT NULL AND title <> ''
          AND reldate IS NOT NULL AND reldate <> ''
    ) parsed
    WHERE reldate IS NOT NULL
)
SELECT b.url,
    CASE WHEN m.title IS NULL THEN 'new'
         WHEN m.title <> b.title AND m.reldate <> b.reldate THEN 'title+reldate'
         WHEN m.title <> b.title THEN 'title'
         WHEN m.reldate <> b.reldate THEN 'reldate'
         ELSE 'unchanged' END AS change,
    m.title AS old_title, b.title AS new_title, m.reldate AS old_reldate, b.reldate AS new_reldate
FROM batch b LEFT JOIN movie m ON m.url = b.url
