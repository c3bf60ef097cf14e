-- The lifetime counts of every catalog movie.
SELECT DISTINCT movie_key, total_ratings, total_tags, active_months FROM join_activity_stats
