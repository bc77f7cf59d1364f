-- Frequency of each rounded score of the early critic export, null as its own value.
SELECT try_cast(round(try_cast(printf('%.6g', CAST(idvscore AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS idvscore, CAST(count(*) AS BIGINT) AS rows
FROM expert_reviews_wide
GROUP BY 1
