-- Range faults of the fact as first built.
SELECT negative_rating_counts, negative_tag_counts, means_below_min, means_above_max
FROM validate_star WHERE stage = 'built'
