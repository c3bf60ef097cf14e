-- All sixteen groupings of four dimensions.
SELECT
    grouping(primary_genre, tmdb_original_language, release_decade, year)::INT AS rolled_up,
    primary_genre,
    tmdb_original_language AS original_language,
    release_decade,
    year,
    count(DISTINCT movie_key) AS movies,
    sum(rating_count)::BIGINT AS ratings,
    sum(tag_count)::BIGINT AS tags,
    sum(stars) / sum(weight) AS mean_rating
FROM attributed_fact
GROUP BY CUBE (primary_genre, tmdb_original_language, release_decade, year)
HAVING count(*) > 0
