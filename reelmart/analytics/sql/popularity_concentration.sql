-- Concentration measures from each year's full ranking.
WITH ranked AS (
    SELECT
        month_key // 100 AS year,
        count(*) AS own,
        count(*) OVER (PARTITION BY year) AS movies,
        (sum(own) OVER (PARTITION BY year))::BIGINT AS ratings,
        row_number() OVER (PARTITION BY year ORDER BY own DESC, movie_id) AS place,
        sum(own) OVER (PARTITION BY year ORDER BY own DESC, movie_id) AS reached
    FROM stacked_events
    WHERE kind = 'rating'
    GROUP BY year, movie_id
)
SELECT
    year,
    movies,
    ratings,
    max(own) / ratings AS top_movie_share,
    sum(own) FILTER (place <= ceil(movies / 100)) / ratings AS top_percent_share,
    min(place) FILTER (2 * reached >= ratings) AS movies_for_half,
    sum((movies + 1 - 2 * place) * own) / (movies * ratings) AS gini
FROM ranked
GROUP BY year, movies, ratings
