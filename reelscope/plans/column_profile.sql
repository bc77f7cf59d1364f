-- Type, rows, non-null, blank and distinct counts of every column of the six raw exports.
SELECT 'metaclean_raw' AS table_name, 'url' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("url") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("url", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "url") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'title' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("title") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("title", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "title") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'studio' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("studio") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("studio", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "studio") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'rating' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("rating") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("rating", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "rating") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'runtime' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("runtime") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("runtime", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "runtime") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'cast' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("cast") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("cast", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "cast") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'director' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("director") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("director", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "director") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'genre' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("genre") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("genre", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "genre") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'summary' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("summary") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("summary", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "summary") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'awards' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("awards") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("awards", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "awards") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'metascore' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("metascore") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("metascore", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "metascore") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'userscore' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("userscore") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("userscore", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "userscore") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_raw' AS table_name, 'reldate' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("reldate") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("reldate", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "reldate") AS BIGINT) AS distinct_values FROM metaclean_raw
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'url' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("url") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("url", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "url") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'title' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("title") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("title", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "title") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'studio' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("studio") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("studio", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "studio") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'rating' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("rating") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("rating", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "rating") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'runtime' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("runtime") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("runtime", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "runtime") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'cast' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("cast") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("cast", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "cast") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'director' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("director") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("director", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "director") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'genre' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("genre") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("genre", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "genre") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'summary' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("summary") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("summary", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "summary") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'awards' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("awards") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("awards", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "awards") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'metascore' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("metascore") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("metascore", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "metascore") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'userscore' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("userscore") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("userscore", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "userscore") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'metaclean_delta' AS table_name, 'reldate' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("reldate") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("reldate", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "reldate") AS BIGINT) AS distinct_values FROM metaclean_delta
UNION ALL
SELECT 'box_office_raw' AS table_name, 'year' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("year") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("year", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "year") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'release_date' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("release_date") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("release_date", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "release_date") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'title' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("title") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("title", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "title") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'genre' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("genre") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("genre", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "genre") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'international_box_office' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("international_box_office") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("international_box_office", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "international_box_office") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'domestic_box_office' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("domestic_box_office") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("domestic_box_office", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "domestic_box_office") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'worldwide_box_office' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("worldwide_box_office") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("worldwide_box_office", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "worldwide_box_office") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'production_budget' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("production_budget") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("production_budget", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "production_budget") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'opening_weekend' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("opening_weekend") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("opening_weekend", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "opening_weekend") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'theatre_count' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("theatre_count") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("theatre_count", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "theatre_count") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'avg_run_per_theatre' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("avg_run_per_theatre") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("avg_run_per_theatre", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "avg_run_per_theatre") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'runtime' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("runtime") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("runtime", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "runtime") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'keywords' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("keywords") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("keywords", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "keywords") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'creative_type' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("creative_type") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("creative_type", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "creative_type") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'url' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("url") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("url", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "url") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'box_office_raw' AS table_name, 'date_normalized' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("date_normalized") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("date_normalized", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "date_normalized") AS BIGINT) AS distinct_values FROM box_office_raw
UNION ALL
SELECT 'userreviews_raw' AS table_name, 'url' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("url") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("url", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "url") AS BIGINT) AS distinct_values FROM userreviews_raw
UNION ALL
SELECT 'userreviews_raw' AS table_name, 'idvscore' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("idvscore") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("idvscore", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "idvscore") AS BIGINT) AS distinct_values FROM userreviews_raw
UNION ALL
SELECT 'userreviews_raw' AS table_name, 'reviewer' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("reviewer") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("reviewer", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "reviewer") AS BIGINT) AS distinct_values FROM userreviews_raw
UNION ALL
SELECT 'userreviews_raw' AS table_name, 'dateP' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("dateP") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("dateP", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "dateP") AS BIGINT) AS distinct_values FROM userreviews_raw
UNION ALL
SELECT 'expertreviews_raw' AS table_name, 'url' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("url") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("url", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "url") AS BIGINT) AS distinct_values FROM expertreviews_raw
UNION ALL
SELECT 'expertreviews_raw' AS table_name, 'reviewer' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("reviewer") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("reviewer", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "reviewer") AS BIGINT) AS distinct_values FROM expertreviews_raw
UNION ALL
SELECT 'expertreviews_raw' AS table_name, 'dateP' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("dateP") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("dateP", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "dateP") AS BIGINT) AS distinct_values FROM expertreviews_raw
UNION ALL
SELECT 'expertreviews_raw' AS table_name, 'idvscore' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("idvscore") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("idvscore", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "idvscore") AS BIGINT) AS distinct_values FROM expertreviews_raw
UNION ALL
SELECT 'expertreviews_raw' AS table_name, 'reviewer_normalized' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("reviewer_normalized") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("reviewer_normalized", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "reviewer_normalized") AS BIGINT) AS distinct_values FROM expertreviews_raw
UNION ALL
SELECT 'expertreviews_raw' AS table_name, 'date_normalized' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("date_normalized") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("date_normalized", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "date_normalized") AS BIGINT) AS distinct_values FROM expertreviews_raw
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'url' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("url") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("url", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "url") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'idvscore' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("idvscore") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "idvscore") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'reviewer' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("reviewer") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("reviewer", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "reviewer") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'dateP' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("dateP") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("dateP", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "dateP") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'rev' AS column_name, 'string' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("rev") AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE trim("rev", ' ') = '') AS BIGINT) AS blank,
    CAST(count(DISTINCT "rev") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'wc' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("wc") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "wc") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'analytic' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("analytic") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "analytic") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'clout' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("clout") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "clout") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'authentic' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("authentic") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "authentic") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'tone' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("tone") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "tone") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'wps' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("wps") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "wps") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'sixltr' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("sixltr") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "sixltr") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'dic' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("dic") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "dic") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'posemo' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("posemo") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "posemo") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'negemo' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("negemo") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "negemo") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'affect' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("affect") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "affect") AS BIGINT) AS distinct_values FROM expert_reviews_wide
UNION ALL
SELECT 'expert_reviews_wide' AS table_name, 'otherp' AS column_name, 'float' AS type,
    CAST(count(*) AS BIGINT) AS rows, CAST(count("otherp") AS BIGINT) AS non_null, CAST(CAST(0 AS BIGINT) AS BIGINT) AS blank,
    CAST(count(DISTINCT "otherp") AS BIGINT) AS distinct_values FROM expert_reviews_wide
