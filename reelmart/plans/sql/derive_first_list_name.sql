-- The stripped first name of two lists, whether the element is an object or plain.
WITH firsts AS (
    SELECT
        tmdb_id,
        field,
        json_extract(payload, '$.' || field || '[0]') AS element,
        element ->> CASE WHEN json_type(element) = 'OBJECT' THEN '$.name' ELSE '$' END AS padded,
        nullif(regexp_replace(padded, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS name
    FROM (
        SELECT *, unnest(['production_companies', 'production_countries']) AS field
        FROM readable_documents
    )
)
SELECT
    tmdb_id,
    max(name) FILTER (field = 'production_companies') AS primary_company,
    max(name) FILTER (field = 'production_countries') AS primary_country
FROM detail_documents
LEFT JOIN firsts USING (tmdb_id)
GROUP BY tmdb_id
