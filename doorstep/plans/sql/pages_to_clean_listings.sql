-- The cleaning rules applied to the extracted records.
-- uses: extract_listings
SELECT * REPLACE ($fills)
FROM (SELECT min(page_id) AS page_id, $fields FROM extract_listings GROUP BY ALL)
WHERE price IS NOT NULL AND area IS NOT NULL AND bedrooms IS NOT NULL
  AND NOT regexp_matches(postal_code, '[A-Za-z]')
