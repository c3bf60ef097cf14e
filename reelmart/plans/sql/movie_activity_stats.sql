-- Lifetime figures per movie.
SELECT
    movie_key,
    sum(rating_count)::BIGINT AS total_ratings,
    sum(tag_count)::BIGINT AS total_tags,
    count(*) AS active_months,
    avg(avg_rating) AS avg_monthly_rating
FROM fact_movie_month
GROUP BY movie_key
