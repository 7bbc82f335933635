-- Every listing against all of its priced peers, of which the five nearest in area stay.
WITH newest AS (
    SELECT * FROM raw_listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, record_id DESC) = 1
)
SELECT
    own.id,
    row_number() OVER (PARTITION BY own.id ORDER BY abs(own.area - peer.area), peer.id)::INT AS place,
    peer.id AS comparable_id,
    peer.price AS comparable_price,
    abs(own.area - peer.area) AS area_gap
FROM newest own JOIN newest peer USING (postal_code, type, bedrooms)
WHERE own.area > 0 AND peer.area > 0 AND peer.price > 0 AND peer.id != own.id
QUALIFY place <= 5
