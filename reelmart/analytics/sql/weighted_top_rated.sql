-- Each genre's best movies by shrunk mean.
SELECT
    primary_genre,
    (row_number() OVER (PARTITION BY primary_genre ORDER BY score DESC, movie_id))::INT AS place,
    movie_id, raters, mean_rating, score
FROM (
    SELECT
        movie_id,
        count(*) AS raters,
        avg(rating) AS mean_rating,
        (sum(rating) + 20 * (SELECT avg(rating) FROM current_ratings)) / (raters + 20) AS score
    FROM current_ratings
    GROUP BY movie_id
)
JOIN described_movies USING (movie_id)
WHERE raters >= 20
QUALIFY place <= 25
