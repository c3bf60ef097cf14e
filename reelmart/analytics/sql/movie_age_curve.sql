-- Figures by release decade and years since release.
SELECT
    release_decade,
    year - release_year AS age_years,
    count(DISTINCT movie_key) AS movies,
    sum(rating_count)::BIGINT AS ratings,
    sum(tag_count)::BIGINT AS tags,
    sum(stars) / sum(weight) AS mean_rating,
    ratings / sum(ratings) OVER (PARTITION BY release_decade) AS rating_share
FROM attributed_fact
WHERE release_year IS NOT NULL
GROUP BY release_decade, age_years
