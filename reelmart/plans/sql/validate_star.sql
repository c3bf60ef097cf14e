-- The audit of the first and of the final star.
WITH facts AS (
    SELECT 'built' AS stage, * FROM fact_movie_month
    UNION ALL
    SELECT 'final', * FROM prune_star
), films AS (
    SELECT 'built' AS stage, movie_key, title, primary_genre FROM dim_movie_base
    UNION ALL
    SELECT 'final', movie_key, title, primary_genre
    FROM described_movies SEMI JOIN kept_movie_keys USING (movie_key)
), months AS (
    SELECT DISTINCT stage, month_key FROM facts
), items AS (
    SELECT
        'fact' AS item,
        *,
        row_number() OVER (PARTITION BY stage, movie_key, month_key) AS occurrence,
        EXISTS (FROM films AS d WHERE d.stage = f.stage AND d.movie_key = f.movie_key) AS has_movie,
        EXISTS (FROM months AS d WHERE d.stage = f.stage AND d.month_key = f.month_key) AS has_month
    FROM facts AS f
    UNION ALL BY NAME SELECT 'movie' AS item, * FROM films
    UNION ALL BY NAME SELECT 'month' AS item, * FROM months
    UNION ALL BY NAME SELECT unnest(['built', 'final']) AS stage
)
SELECT
    stage,
    count(*) FILTER (occurrence > 1) AS duplicate_fact_rows,
    count(*) FILTER (item = 'fact' AND movie_key IS NULL) AS null_movie_keys,
    count(*) FILTER (item = 'fact' AND month_key IS NULL) AS null_month_keys,
    count(*) FILTER (NOT has_movie) AS orphan_movie_rows,
    count(*) FILTER (NOT has_month) AS orphan_month_rows,
    count(*) FILTER (rating_count < 0) AS negative_rating_counts,
    count(*) FILTER (tag_count < 0) AS negative_tag_counts,
    count(*) FILTER (avg_rating < 0.5) AS means_below_min,
    count(*) FILTER (avg_rating > 5) AS means_above_max,
    count(*) FILTER (item = 'movie' AND title IS NULL) AS missing_titles,
    count(*) FILTER (item = 'movie' AND primary_genre IS NULL) AS missing_primary_genres,
    count(*) FILTER (item = 'movie') AS movie_rows,
    count(*) FILTER (item = 'month') AS month_rows,
    count(*) FILTER (item = 'fact') AS fact_rows
FROM items
GROUP BY stage
