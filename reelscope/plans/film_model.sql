-- The five film tables as common table expressions over the four staging
-- exports.  Query files that read the loaded model are appended after these.
-- Repeated review keys keep their first row in file order (row_number() OVER ()
-- over a plain scan numbers the rows in file order).
movie_candidates AS (
    SELECT DISTINCT url, title,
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
    FROM metaclean_raw
    WHERE url IS NOT NULL AND url <> '' AND title IS NOT NULL AND title <> ''
      AND reldate IS NOT NULL AND reldate <> ''
),
movie AS (
    SELECT CAST(row_number() OVER (ORDER BY url) AS BIGINT) AS movie_id, url, title, reldate
    FROM movie_candidates
    WHERE reldate IS NOT NULL
),
performance_rows AS (
    SELECT title,
        CASE WHEN regexp_matches(date_normalized, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
             THEN CAST(try_strptime(date_normalized, '%d/%m/%Y') AS DATE) END AS reldate,
        try_cast(nullif(regexp_replace(production_budget, '[^0-9.\-]', '', 'g'), '') AS DECIMAL(14,2)) AS production_budget,
        try_cast(nullif(regexp_replace(worldwide_box_office, '[^0-9.\-]', '', 'g'), '') AS DECIMAL(14,2)) AS worldwide_box_office,
        try_cast(nullif(regexp_replace(opening_weekend, '[^0-9.\-]', '', 'g'), '') AS DECIMAL(14,2)) AS opening_weekend_revenue
    FROM box_office_raw
),
performance AS (
    SELECT movie_id, url, production_budget, worldwide_box_office, opening_weekend_revenue
    FROM (
        SELECT m.movie_id, m.url, s.production_budget, s.worldwide_box_office, s.opening_weekend_revenue,
            row_number() OVER (PARTITION BY m.movie_id
                               ORDER BY s.production_budget ASC NULLS LAST,
                                        s.worldwide_box_office ASC NULLS LAST,
                                        s.opening_weekend_revenue ASC NULLS LAST) AS pick
        FROM performance_rows s JOIN movie m ON m.title = s.title AND m.reldate = s.reldate
    ) ranked
    WHERE pick = 1
),
distribution_rows AS (
    SELECT title,
        CASE
            WHEN regexp_matches(trim(date_normalized, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(trim(date_normalized, ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(trim(date_normalized, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                THEN CAST(try_strptime(trim(date_normalized, ' '), '%d/%m/%Y') AS DATE)
            WHEN regexp_matches(trim(date_normalized, ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
                THEN CAST(try_strptime(trim(date_normalized, ' '), '%d-%m-%Y') AS DATE)
            WHEN regexp_matches(trim(date_normalized, ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$')
                THEN CAST(try_strptime(replace(trim(date_normalized, ' '), ',', ''), '%b %d %Y') AS DATE)
        END AS reldate,
        try_cast(nullif(regexp_replace(opening_weekend, '[^0-9.\-]', '', 'g'), '') AS DECIMAL(14,2)) AS opening_weekend_revenue,
        try_cast(round(try_cast(nullif(regexp_replace(theatre_count, '[^0-9.\-]', '', 'g'), '') AS DECIMAL(38,18)), 0) AS INTEGER) AS theatre_count,
        try_cast(nullif(regexp_replace(avg_run_per_theatre, '[^0-9.\-]', '', 'g'), '') AS DECIMAL(14,2)) AS avg_run_per_theatre
    FROM box_office_raw
    WHERE date_normalized IS NOT NULL
),
distribution AS (
    SELECT movie_id, url, opening_weekend_revenue, theatre_count, avg_run_per_theatre
    FROM (
        SELECT m.movie_id, m.url, s.opening_weekend_revenue, s.theatre_count, s.avg_run_per_theatre,
            row_number() OVER (PARTITION BY m.movie_id
                               ORDER BY s.opening_weekend_revenue ASC NULLS LAST,
                                        s.theatre_count ASC NULLS LAST,
                                        s.avg_run_per_theatre ASC NULLS LAST) AS pick
        FROM distribution_rows s JOIN movie m ON m.title = s.title AND m.reldate = s.reldate
    ) ranked
    WHERE pick = 1
),
user_review_rows AS (
    SELECT url, reviewer,
        CASE
            WHEN regexp_matches(trim(dateP, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(trim(dateP, ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(trim(dateP, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                THEN CAST(try_strptime(trim(dateP, ' '), '%d/%m/%Y') AS DATE)
            WHEN regexp_matches(trim(dateP, ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
                THEN CAST(try_strptime(trim(dateP, ' '), '%d-%m-%Y') AS DATE)
            WHEN regexp_matches(trim(dateP, ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$')
                THEN CAST(try_strptime(replace(trim(dateP, ' '), ',', ''), '%b %d %Y') AS DATE)
        END AS datep,
        CASE WHEN regexp_matches(trim(idvscore, ' '), '^[+-]?[0-9]+$')
             THEN try_cast(trim(idvscore, ' ') AS INTEGER) END AS idvscore,
        arrival
    FROM (SELECT *, row_number() OVER () AS arrival FROM userreviews_raw) ordered
    WHERE url IS NOT NULL AND reviewer IS NOT NULL AND dateP IS NOT NULL
),
user_reviews AS (
    SELECT CAST(row_number() OVER (ORDER BY d.url, d.reviewer, d.datep) AS BIGINT) AS review_id,
        m.movie_id, d.url, d.reviewer, d.datep, d.idvscore
    FROM (
        SELECT url, reviewer, datep, idvscore,
            row_number() OVER (PARTITION BY url, reviewer, datep ORDER BY arrival) AS pick
        FROM user_review_rows WHERE datep IS NOT NULL
    ) d JOIN movie m ON m.url = d.url
    WHERE d.pick = 1
),
expert_review_rows AS (
    SELECT url, reviewer, reviewer_normalized,
        CASE
            WHEN regexp_matches(trim(date_normalized, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(trim(date_normalized, ' '), '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(trim(date_normalized, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                THEN CAST(try_strptime(trim(date_normalized, ' '), '%d/%m/%Y') AS DATE)
            WHEN regexp_matches(trim(date_normalized, ' '), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
                THEN CAST(try_strptime(trim(date_normalized, ' '), '%d-%m-%Y') AS DATE)
            WHEN regexp_matches(trim(date_normalized, ' '), '^[A-Za-z]{3} [0-9]{1,2},? [0-9]{4}$')
                THEN CAST(try_strptime(replace(trim(date_normalized, ' '), ',', ''), '%b %d %Y') AS DATE)
        END AS date,
        CASE WHEN regexp_matches(trim(idvscore, ' '), '^[+-]?[0-9]+$')
             THEN try_cast(trim(idvscore, ' ') AS INTEGER) END AS idvscore,
        arrival
    FROM (SELECT *, row_number() OVER () AS arrival FROM expertreviews_raw) ordered
    WHERE url IS NOT NULL AND reviewer_normalized IS NOT NULL AND date_normalized IS NOT NULL
),
expert_reviews AS (
    SELECT CAST(row_number() OVER (ORDER BY d.url, d.reviewer_normalized, d.date) AS BIGINT) AS expert_review_id,
        m.movie_id, d.url, d.reviewer, d.reviewer_normalized, d.date, d.idvscore
    FROM (
        SELECT url, reviewer, reviewer_normalized, date, idvscore,
            row_number() OVER (PARTITION BY url, reviewer_normalized, date ORDER BY arrival) AS pick
        FROM expert_review_rows WHERE date IS NOT NULL
    ) d JOIN movie m ON m.url = d.url
    WHERE d.pick = 1
)
