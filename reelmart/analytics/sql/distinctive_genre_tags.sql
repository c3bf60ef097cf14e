-- Each genre's twenty tags with the highest lift.
WITH tagged AS (
    SELECT DISTINCT movie_id, primary_genre, tag
    FROM cleaned_tags JOIN described_movies USING (movie_id)
), counted AS (
    SELECT DISTINCT
        primary_genre,
        tag,
        count(*) OVER (PARTITION BY primary_genre, tag) AS both_movies,
        count(DISTINCT movie_id) OVER (PARTITION BY primary_genre) AS genre_movies,
        count(*) OVER (PARTITION BY tag) AS tag_movies,
        both_movies * count(DISTINCT movie_id) OVER () / (genre_movies * tag_movies) AS lift
    FROM tagged
)
SELECT
    primary_genre,
    (row_number() OVER (PARTITION BY primary_genre ORDER BY lift DESC, both_movies DESC, tag))::INT
        AS place,
    tag, both_movies, genre_movies, tag_movies, lift
FROM counted
WHERE both_movies >= 3
QUALIFY place <= 20
