-- The pruned fact by month, then by movie.
SELECT * FROM prune_star ORDER BY month_key, movie_key
