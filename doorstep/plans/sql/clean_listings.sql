-- The cleaning rules applied to the store.
SELECT * REPLACE ($fills)
FROM (SELECT min(record_id) AS record_id, $fields FROM raw_listings GROUP BY ALL)
WHERE price IS NOT NULL AND area IS NOT NULL AND bedrooms IS NOT NULL
  AND NOT regexp_matches(postal_code, '[A-Za-z]')
