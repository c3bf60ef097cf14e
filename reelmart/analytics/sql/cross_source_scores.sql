-- Agreement of own and outside scores per source and genre.
SELECT
    source,
    primary_genre,
    count(*) AS movies,
    avg(own) AS own_mean,
    avg(outside) AS outside_mean,
    avg(abs(own - outside)) AS mean_abs_gap,
    CASE WHEN movies >= 3 AND max(own) - min(own) > 1e-12 AND max(outside) > min(outside)
        THEN corr(own, outside) END AS correlation
FROM (
    SELECT
        primary_genre,
        2 * sum(stars) / sum(weight) AS own,
        unnest(['imdb', 'tmdb']) AS source,
        unnest([imdb_avg_rating, tmdb_vote_average]) AS outside
    FROM attributed_fact
    GROUP BY movie_key, primary_genre, imdb_avg_rating, tmdb_vote_average
)
WHERE own IS NOT NULL AND outside > 0
GROUP BY source, primary_genre
