-- The title dump's text columns with real nulls.
SELECT tconst, title_type, primary_title, original_title, genres FROM typed_title_basics
