-- The cleaning rules for exports applied to a one-off crawl, whose text has been through CSV.
-- uses: standalone_crawl
WITH read_back AS (
    SELECT
        * EXCLUDE (postal_code, type, subtype, kitchen, type_of_sale, state_of_building),
        list_filter(
            [COLUMNS(['postal_code', 'type', 'subtype', 'kitchen', 'type_of_sale', 'state_of_building'])],
            lambda cell: cell NOT IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null')
        )[1]
    FROM standalone_crawl
)
SELECT * REPLACE ($fills)
FROM (SELECT DISTINCT $fields FROM read_back)
WHERE price IS NOT NULL AND area IS NOT NULL AND bedrooms IS NOT NULL
  AND NOT regexp_matches(coalesce(postal_code, ''), '[A-Za-z]')
