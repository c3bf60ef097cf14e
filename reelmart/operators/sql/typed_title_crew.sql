-- The crew dump with real nulls.
SELECT tconst, nullif(nullif(directors, '\N'), '') AS directors
FROM title_crew
