-- User review keys held by more than one qualifying row, with their score spread.
WITH rows_ AS (
    SELECT url, reviewer, CASE
            WHEN regexp_matches(trim(dateP, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(dateP, ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(trim(dateP, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(dateP, ' '), '%d/%m/%Y') AS DATE)
            WHEN regexp_matches(trim(dateP, ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(trim(dateP, ' '), '%d-%m-%Y') AS DATE)
            WHEN regexp_matches(trim(dateP, ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$') THEN CAST(try_strptime(replace(trim(dateP, ' '), ',', ''), '%b %d %Y') AS DATE)
        END AS datep, CASE WHEN regexp_matches(trim(idvscore, ' '), '^[+-]?[0-9]+$') THEN try_cast(trim(idvscore, ' ') AS INTEGER) END AS idvscore
    FROM userreviews_raw
    WHERE url IS NOT NULL AND reviewer IS NOT NULL AND dateP IS NOT NULL
)
SELECT url, reviewer, datep, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT idvscore) AS BIGINT) AS scores,
    min(idvscore) AS min_score, max(idvscore) AS max_score
FROM rows_ WHERE datep IS NOT NULL
GROUP BY url, reviewer, datep
HAVING count(*) > 1
