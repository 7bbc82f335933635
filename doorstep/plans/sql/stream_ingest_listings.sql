-- The store once all records have arrived.
SELECT DISTINCT $fields FROM raw_listings
