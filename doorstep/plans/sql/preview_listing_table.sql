-- The first five records.
SELECT DISTINCT record_id, $fields FROM raw_listings ORDER BY record_id LIMIT 5
