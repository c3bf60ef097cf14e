-- Ratings, mean rating and tags per movie and month. The mean is rounded half to even.
SELECT
    movie_id AS movie_key,
    month_key,
    count(*) FILTER (kind = 'rating') AS rating_count,
    round_even((sum(rating::DECIMAL(28, 8)) * 10000)::DOUBLE / count(rating), 0) / 10000
        AS avg_rating,
    count(*) FILTER (kind = 'tag') AS tag_count
FROM stacked_events
GROUP BY movie_id, month_key
