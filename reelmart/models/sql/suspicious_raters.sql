-- Each account's three signals, combined as independent pieces of evidence.
WITH moments AS (
    SELECT user_id, count(*) AS deliveries, count(DISTINCT movie_id) AS handled
    FROM stacked_events
    GROUP BY user_id, event_sec // 5
), pace AS (
    SELECT
        user_id,
        sum(deliveries)::BIGINT AS events,
        coalesce(sum(handled) FILTER (handled > 1), 0) / (sum(handled) + 3) AS rushed_share
    FROM moments
    GROUP BY user_id
), pushing AS (
    SELECT
        user_id,
        count(*) FILTER (rating IN (0.5, 5) AND abs(rating - others) >= 0.75) / (count(*) + 3)
            AS pushed
    FROM (
        SELECT *, (sum(rating) OVER movie - rating) / nullif(count(*) OVER movie - 1, 0) AS others
        FROM current_ratings
        WINDOW movie AS (PARTITION BY movie_id)
    )
    GROUP BY user_id
), repetition AS (
    SELECT user_id, (max(tagged) - 1) / (sum(tagged) + 3) AS repeated
    FROM (SELECT user_id, tag, count(DISTINCT movie_id) AS tagged FROM cleaned_tags GROUP BY ALL)
    GROUP BY user_id
)
SELECT
    pace.*,
    coalesce(pushed, 0) AS pushed_share,
    coalesce(repeated, 0) AS same_tag_share,
    1 - (1 - 0.95 * rushed_share) * (1 - 0.45 * pushed_share) * (1 - 0.45 * same_tag_share)
        AS suspicion,
    suspicion >= 0.6 AS suspicious
FROM pace
LEFT JOIN pushing USING (user_id)
LEFT JOIN repetition USING (user_id)
