-- Each listing's prices once all records have arrived.
SELECT *, last_price < first_price AS reduced
FROM (
    SELECT
        id,
        first(price ORDER BY scraped_at, record_id) AS first_price, min(scraped_at) AS first_seen,
        last(price ORDER BY scraped_at, record_id) AS last_price, max(scraped_at) AS last_seen,
        min(price) AS min_price, max(price) AS max_price
    FROM raw_listings WHERE id IS NOT NULL AND price > 0 GROUP BY id
)
