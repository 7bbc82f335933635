-- The fate of every stored row, by night.
WITH fates AS (
    SELECT ingest_date, CASE
        WHEN row_number() OVER (PARTITION BY $fields ORDER BY record_id) > 1 THEN 'repeat'
        WHEN price IS NULL OR area IS NULL OR bedrooms IS NULL THEN 'missing'
        WHEN postal_code IS NULL OR regexp_matches(postal_code, '[A-Za-z]') THEN 'postcode'
        ELSE 'kept'
    END AS fate
    FROM raw_listings
)
SELECT
    ingest_date,
    count(*) AS stored_rows,
    count(*) FILTER (fate = 'repeat') AS repeats,
    count(*) FILTER (fate = 'missing') AS missing_required,
    count(*) FILTER (fate = 'postcode') AS bad_postcode,
    count(*) FILTER (fate = 'kept') AS kept
FROM fates
GROUP BY ingest_date
