-- The three published tables, joined.
SELECT
    movie_key, month_key, rating_count, avg_rating, tag_count, year_month, quarter,
    title, primary_genre, release_year, runtime_minutes, director_name,
    tmdb_original_language, tmdb_primary_company
FROM prune_star
JOIN dim_date USING (month_key)
JOIN finalize_star USING (movie_key)
