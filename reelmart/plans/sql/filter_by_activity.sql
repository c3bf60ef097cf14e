-- The dimension rows that meet both thresholds.
SELECT * FROM join_activity_stats WHERE total_ratings >= 20 AND active_months >= 2
