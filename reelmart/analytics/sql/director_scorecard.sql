-- Figures per director name.
SELECT
    director_name,
    count(*) AS movies,
    sum(own_ratings)::BIGINT AS ratings,
    sum(own_tags)::BIGINT AS tags,
    sum(stars) / sum(weight) AS mean_rating,
    avg(imdb_avg_rating) AS mean_imdb_rating,
    min(release_year) AS first_year,
    max(release_year) AS last_year,
    first(movie_key ORDER BY own_ratings DESC, movie_key) AS top_movie_key
FROM (
    SELECT
        movie_key, director_name, imdb_avg_rating, release_year,
        sum(rating_count) AS own_ratings,
        sum(tag_count) AS own_tags,
        sum(stars) AS stars,
        sum(weight) AS weight
    FROM attributed_fact
    WHERE director_name IS NOT NULL
    GROUP BY ALL
)
GROUP BY director_name
