-- Records of the files that the store lacks.
-- uses: load_listing_table
SELECT min(ingest_date) AS ingest_date, $fields
FROM (SELECT *, row($fields) AS listing FROM load_listing_table) AS arriving
WHERE NOT EXISTS (
    FROM (SELECT row($fields) AS listing FROM raw_listings) AS known
    WHERE known.listing IS NOT DISTINCT FROM arriving.listing
)
GROUP BY ALL
