-- How much of the dimension the title dumps match.
SELECT
    count(*) AS total_rows,
    count(title_type) AS matched_basics,
    matched_basics / nullif(total_rows, 0) AS basics_share,
    count(imdb_avg_rating) AS matched_ratings,
    matched_ratings / nullif(total_rows, 0) AS ratings_share,
    count(director_name) AS matched_directors,
    matched_directors / nullif(total_rows, 0) AS directors_share,
    count(*) FILTER (title_type <> 'movie') AS non_movie_matches
FROM enrich_with_imdb
