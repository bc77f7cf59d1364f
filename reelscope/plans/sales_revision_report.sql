-- Films matched by more than one sales row under the distribution rules, and how the rows differ.
WITH linked AS (
    SELECT m.url, s.opening_weekend_revenue, s.theatre_count, s.avg_run_per_theatre
    FROM distribution_rows s JOIN movie m ON m.title = s.title AND m.reldate = s.reldate
)
SELECT url, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT (opening_weekend_revenue, theatre_count, avg_run_per_theatre)) AS BIGINT) AS variants,
    min(opening_weekend_revenue) AS min_opening, max(opening_weekend_revenue) AS max_opening,
    min(theatre_count) AS min_theatres, max(theatre_count) AS max_theatres
FROM linked
GROUP BY url
HAVING count(*) > 1
