-- Captures whose price differs from the one before.
SELECT *, (new_price - old_price) / old_price AS change_rate
FROM (
    SELECT
        record_id, id, scraped_at,
        lag(price) OVER (PARTITION BY id ORDER BY scraped_at, record_id) AS old_price,
        price AS new_price
    FROM (SELECT DISTINCT * FROM raw_listings WHERE id IS NOT NULL AND price > 0)
)
WHERE new_price <> old_price
