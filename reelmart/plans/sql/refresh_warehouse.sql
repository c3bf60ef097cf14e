-- The published star over all events, against the one over those that landed before 2023.
WITH early AS (
    SELECT
        movie_id AS movie_key,
        month_key,
        count(*) FILTER (kind = 'rating') AS ratings,
        count(*) FILTER (kind = 'tag') AS tags
    FROM stacked_events
    WHERE landed_sec < epoch(DATE '2023-01-01')
    GROUP BY movie_id, month_key
),
published AS (
    SELECT * FROM early
    WINDOW movie AS (PARTITION BY movie_key)
    QUALIFY sum(ratings) OVER movie >= 20 AND count(*) OVER movie >= 2
)
SELECT
    movie_key, month_key, rating_count, avg_rating, tag_count,
    year_month, title, release_year, director_name, tmdb_original_language,
    CASE
        WHEN ratings IS NULL THEN 'inserted'
        WHEN ratings = rating_count AND tags = tag_count THEN 'unchanged'
        ELSE 'updated'
    END AS change,
    movie_key NOT IN (SELECT movie_key FROM published) AS new_movie
FROM build_warehouse
LEFT JOIN published USING (movie_key, month_key)
