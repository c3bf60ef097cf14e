-- The titles that are films.
SELECT * FROM typed_title_basics WHERE title_type = 'movie'
