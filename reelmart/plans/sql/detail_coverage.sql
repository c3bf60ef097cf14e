-- How much of the pruned dimension the documents cover.
SELECT
    count(*) AS total_rows,
    count(*) FILTER (tmdb_fetch_status = 'ok') AS ok_rows,
    ok_rows / nullif(total_rows, 0) AS ok_share,
    count(tmdb_original_language) AS language_rows,
    language_rows / nullif(total_rows, 0) AS language_share,
    count(tmdb_primary_company) AS company_rows,
    company_rows / nullif(total_rows, 0) AS company_share,
    count(*) FILTER (tmdb_fetch_status = 'not_found') AS not_found_rows,
    not_found_rows / nullif(total_rows, 0) AS not_found_share
FROM enrich_with_details
