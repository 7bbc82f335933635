-- The store and the export, matched by column name.
SELECT 'store' AS origin, $fields FROM raw_listings
UNION ALL BY NAME
SELECT 'archive' AS origin, * FROM archive_listings
