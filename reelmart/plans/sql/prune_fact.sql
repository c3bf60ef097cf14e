-- The fact that the pruning stage stores.
SELECT * FROM prune_star
