-- The early critic export narrowed: rounded score (0 for null), strictly parsed date, row id.
WITH narrow AS (
    SELECT url, reviewer, rev, coalesce(try_cast(round(try_cast(printf('%.6g', CAST(idvscore AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)), CAST(0 AS DECIMAL(5,2))) AS idvscore,
        CASE WHEN regexp_matches(dateP, '^[A-Z][a-z]{2} [0-9]{1,2} [0-9]{4}$')
             THEN CAST(try_strptime(dateP, '%b %d %Y') AS DATE) END AS datep
    FROM expert_reviews_wide
)
SELECT url, reviewer, rev, idvscore, datep,
    CAST(row_number() OVER (ORDER BY url NULLS LAST, reviewer NULLS LAST, sha256(rev) NULLS LAST,
                            idvscore NULLS LAST, datep NULLS LAST) AS INTEGER) AS id
FROM narrow
