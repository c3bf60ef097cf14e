-- Tags without case and outer padding, less the blank ones.
SELECT *
FROM (
    SELECT * REPLACE (
        lower(regexp_replace(tag, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS tag
    )
    FROM movie_tags
)
WHERE tag <> ''
