-- Headline figures at five grains.
SELECT
    grain,
    period,
    count(DISTINCT movie_key) AS movies,
    sum(rating_count)::BIGINT AS ratings,
    sum(tag_count)::BIGINT AS tags,
    sum(stars) / sum(weight) AS mean_rating,
    tags / nullif(ratings, 0) AS tags_per_rating
FROM (
    SELECT
        *,
        unnest(['month', 'quarter', 'year', 'decade', 'all']) AS grain,
        unnest([year_month, year || '-' || quarter, year::TEXT, decade::TEXT, 'all']) AS period
    FROM attributed_fact
)
GROUP BY grain, period
