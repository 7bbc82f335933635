-- The files' nights, and the store's other nights.
-- uses: load_listing_table
SELECT ingest_date, $fields FROM load_listing_table
UNION ALL
SELECT ingest_date, $fields FROM raw_listings ANTI JOIN load_listing_table USING (ingest_date)
