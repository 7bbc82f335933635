-- The clean rows of the category files once both crawls have been appended to them.
-- uses: crawl_houses, crawl_apartments, load_listing_table
WITH crawled AS (
    SELECT $fields FROM crawl_houses UNION ALL SELECT $fields FROM crawl_apartments
), appended AS (
    SELECT IF(
        COLUMNS(*)::VARCHAR IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null'),
        NULL, COLUMNS(*)
    ) FROM crawled
)
SELECT * REPLACE ($fills)
FROM (SELECT $fields FROM load_listing_table UNION SELECT * FROM appended)
WHERE price IS NOT NULL AND area IS NOT NULL AND bedrooms IS NOT NULL
  AND NOT regexp_matches(postal_code, '[A-Za-z]')
