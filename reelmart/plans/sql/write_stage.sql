-- The staging layer stores the whole wide monthly table.
SELECT * FROM monthly_staging
