-- Every event with the start of its UTC month.
SELECT kind = 'rating' AS is_rating, user_id, movie_id, event_sec, month_start
FROM stacked_events JOIN dim_date USING (month_key)
