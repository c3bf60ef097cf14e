-- Clusters as the transitive closure of shared outside ids.
WITH RECURSIVE claims AS (
    SELECT movie_id, unnest(['title ' || imdbId, 'detail ' || tmdbId]) AS outside_id
    FROM dim_movie_base
), reach AS (
    SELECT movie_id, movie_id AS reached FROM described_movies
    UNION
    SELECT reach.movie_id, theirs.movie_id
    FROM reach
    JOIN claims AS ours ON ours.movie_id = reached
    JOIN claims AS theirs ON theirs.outside_id = ours.outside_id
)
SELECT
    movie_id,
    min(reached) AS canonical_movie_id,
    count(*) AS cluster_movies,
    coalesce(sum(ratings), 0)::BIGINT AS cluster_ratings
FROM reach
LEFT JOIN (SELECT movie_id AS reached, count(*) AS ratings FROM movie_ratings GROUP BY ALL)
    USING (reached)
GROUP BY movie_id
