-- Ratings per day and genre.
SELECT
    epoch_ms(event_sec * 1000)::DATE AS event_date,
    movie_key IS NOT NULL AS in_catalog,
    CASE WHEN movie_key IS NOT NULL THEN primary_genre ELSE 'Unknown' END AS primary_genre,
    count(*) AS ratings,
    avg(rating) AS mean_rating
FROM movie_ratings
LEFT JOIN described_movies USING (movie_id)
GROUP BY 1, 2, 3
