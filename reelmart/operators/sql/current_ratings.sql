-- Each user's latest rating of each movie.
SELECT *
FROM rating_versions
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_sec DESC, rating DESC) = 1
