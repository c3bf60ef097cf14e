-- The fact with catalog attributes.
SELECT
    movie_key, month_start, rating_count, avg_rating, tag_count,
    title, genres, primary_genre, release_year, imdbId, tmdbId
FROM fact_movie_month
JOIN dim_date USING (month_key)
LEFT JOIN dim_movie_base USING (movie_key)
