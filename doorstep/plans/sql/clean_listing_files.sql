-- The cleaning rules applied to the category files.
-- uses: load_listing_table
SELECT * REPLACE ($fills)
FROM (SELECT DISTINCT $fields FROM load_listing_table)
WHERE price IS NOT NULL AND area IS NOT NULL AND bedrooms IS NOT NULL
  AND NOT regexp_matches(postal_code, '[A-Za-z]')
