-- Missing attributes of the dimension as first built.
SELECT missing_titles, missing_primary_genres FROM validate_star WHERE stage = 'built'
