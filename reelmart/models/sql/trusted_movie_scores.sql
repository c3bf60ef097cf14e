-- Each movie's mean with and without the suspicious accounts.
SELECT
    movie_id,
    count(*) AS raters,
    avg(rating) AS mean_rating,
    count(*) FILTER (suspicious) AS suspicious_raters,
    avg(rating) FILTER (NOT suspicious) AS trusted_rating
FROM current_ratings
JOIN suspicious_raters USING (user_id)
GROUP BY movie_id
