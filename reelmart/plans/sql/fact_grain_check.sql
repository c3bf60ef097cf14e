-- Key faults of the fact as first built.
SELECT duplicate_fact_rows, null_movie_keys, null_month_keys
FROM validate_star WHERE stage = 'built'
