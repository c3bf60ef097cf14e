-- The name dump with real nulls.
SELECT nconst, nullif(nullif(primary_name, '\N'), '') AS primary_name
FROM name_basics
