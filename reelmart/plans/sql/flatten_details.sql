-- The typed fields of the documents that kept movies link to.
SELECT * EXCLUDE (detail_year) FROM flat_documents SEMI JOIN distinct_detail_ids USING (tmdb_id)
