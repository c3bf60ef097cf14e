-- The spread of each movie's current ratings.
SELECT * REPLACE (
    [len([r FOR r IN histogram IF r > (k - 1) / 2 AND r <= k / 2]) FOR k IN range(1, 11)]
        AS histogram
)
FROM (
    SELECT
        movie_id,
        count(*) AS raters,
        avg(rating) AS mean_rating,
        stddev_samp(rating) AS stddev_rating,
        quantile_cont(rating, 0.25) AS p25,
        quantile_cont(rating, 0.5) AS median_rating,
        quantile_cont(rating, 0.75) AS p75,
        list(rating) AS histogram,
        2 * least(count_if(rating <= 2), count_if(rating >= 4)) / raters AS polarization
    FROM current_ratings
    GROUP BY movie_id
)
