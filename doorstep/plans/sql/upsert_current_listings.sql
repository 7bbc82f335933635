-- The latest record of every listing.
SELECT
    record_id, scraped_at,
    min(scraped_at) OVER (PARTITION BY id) AS first_seen, count(*) OVER (PARTITION BY id) AS records,
    $fields
FROM (SELECT DISTINCT * FROM raw_listings WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, record_id DESC) = 1
