-- Means and medians per postcode and type.
-- uses: clean_listings
SELECT
    postal_code, coalesce(type, 'Unknown') AS type, count(*) AS row_count, count(DISTINCT id) AS listings,
    avg(price) AS mean_price, median(price) AS median_price, median(area) AS median_area,
    median(price / area) AS median_price_per_m2
FROM clean_listings
WHERE price > 0 AND area > 0
GROUP BY 1, 2
