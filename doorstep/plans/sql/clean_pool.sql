-- The clean rows of the nightly run: both crawls, the category files and the store, pooled.
-- uses: crawl_houses, crawl_apartments, load_listing_table
SELECT * REPLACE ($fills)
FROM (
    SELECT $fields FROM crawl_houses
    UNION SELECT $fields FROM crawl_apartments
    UNION SELECT $fields FROM load_listing_table
    UNION SELECT $fields FROM raw_listings
)
WHERE price IS NOT NULL AND area IS NOT NULL AND bedrooms IS NOT NULL
  AND NOT regexp_matches(postal_code, '[A-Za-z]')
