-- The size of each table as first built.
SELECT movie_rows, month_rows, fact_rows FROM validate_star WHERE stage = 'built'
