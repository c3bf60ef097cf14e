-- The pruned fact in export order.
SELECT row_number() OVER (ORDER BY month_key, movie_key) AS line_rank, * FROM prune_star
