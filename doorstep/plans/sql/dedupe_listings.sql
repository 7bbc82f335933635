-- Each distinct record once.
SELECT
    min(record_id) AS record_id, count(*) AS copies,
    min(ingest_date) AS first_date, max(ingest_date) AS last_date, $fields
FROM raw_listings
GROUP BY ALL
