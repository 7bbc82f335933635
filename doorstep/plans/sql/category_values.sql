-- The values of the category fields.
SELECT
    field_name, coalesce(stated, 'Unknown') AS field_value,
    count(DISTINCT record_id) AS records, count(DISTINCT id) AS listings,
    min(ingest_date) AS first_date, max(ingest_date) AS last_date
FROM raw_listings
UNPIVOT INCLUDE NULLS (stated FOR field_name IN (type, subtype, kitchen, type_of_sale, state_of_building))
GROUP BY ALL
