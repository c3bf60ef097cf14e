-- The two monthly rollups, aligned by a full join.
SELECT
    movie_id AS movie_key,
    month_key,
    coalesce(ratings, 0) AS rating_count,
    coalesce(scored, 0) AS scored_count,
    coalesce(tags, 0) AS tag_count
FROM (
    SELECT movie_id, month_key, count(*) AS ratings, count(rating) AS scored
    FROM stacked_events WHERE kind = 'rating' GROUP BY ALL
)
FULL JOIN (
    SELECT movie_id, month_key, count(*) AS tags FROM stacked_events WHERE kind = 'tag' GROUP BY ALL
) USING (movie_id, month_key)
