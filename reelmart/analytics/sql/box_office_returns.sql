-- Money figures per company and per country.
SELECT
    facet,
    name,
    count(*) AS films,
    sum(tmdb_budget)::BIGINT AS total_budget,
    sum(tmdb_revenue)::BIGINT AS total_revenue,
    total_revenue / total_budget AS return_ratio,
    median(tmdb_revenue / tmdb_budget) AS median_ratio,
    count(*) FILTER (tmdb_revenue > tmdb_budget) AS profitable_films
FROM (
    SELECT DISTINCT
        tmdbId,
        tmdb_budget,
        tmdb_revenue,
        unnest(['company', 'country']) AS facet,
        unnest([tmdb_primary_company, tmdb_primary_country]) AS name
    FROM finalize_star
    WHERE tmdb_budget > 0 AND tmdb_revenue > 0
)
GROUP BY facet, name
