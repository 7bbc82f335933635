-- Rows beyond the fences of their postcode and type.
-- uses: clean_listings
WITH priced AS (
    SELECT record_id, id, postal_code, coalesce(type, 'Unknown') AS type, price / area AS price_per_m2
    FROM clean_listings WHERE area > 0
), markets AS (
    SELECT postal_code, type, quantile_cont(price_per_m2, 0.25) AS q1, quantile_cont(price_per_m2, 0.75) AS q3
    FROM priced GROUP BY postal_code, type HAVING count(*) >= 10
)
SELECT priced.*, q1, q3, CASE WHEN price_per_m2 < q1 THEN 'low' ELSE 'high' END AS side
FROM priced JOIN markets USING (postal_code, type)
WHERE greatest(q1 - price_per_m2, price_per_m2 - q3) > 1.5 * (q3 - q1) + 0.000001
