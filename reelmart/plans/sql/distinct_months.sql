-- The months with any event.
SELECT month_key, month_start FROM dim_date
