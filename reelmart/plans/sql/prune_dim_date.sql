-- The months that the pruned fact uses.
SELECT * FROM dim_date SEMI JOIN prune_star USING (month_key)
