-- Ids of kept movies without a readable saved document.
SELECT
    tmdbId AS tmdb_id,
    CASE WHEN count(saved.tmdb_id) > 0 THEN 'unreadable' ELSE 'missing' END AS reason,
    count(DISTINCT movie_key) AS movies
FROM dim_movie_base
SEMI JOIN kept_movie_keys USING (movie_key)
LEFT JOIN detail_documents AS saved ON saved.tmdb_id = tmdbId
WHERE tmdbId IS NOT NULL AND tmdbId NOT IN (SELECT tmdb_id FROM readable_documents)
GROUP BY tmdbId
