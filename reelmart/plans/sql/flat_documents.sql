-- The typed fields of every id's document, and the year of its release date.
SELECT
    tmdb_id,
    fetch_status AS tmdb_fetch_status,
    title AS tmdb_title,
    release_date AS tmdb_release_date,
    original_language AS tmdb_original_language,
    popularity AS tmdb_popularity,
    budget AS tmdb_budget,
    revenue AS tmdb_revenue,
    status AS tmdb_status,
    vote_average AS tmdb_vote_average,
    vote_count AS tmdb_vote_count,
    primary_company AS tmdb_primary_company,
    primary_country AS tmdb_primary_country,
    detail_year
FROM upsert_detail_documents
LEFT JOIN typed_payloads USING (payload)
