-- The population stability index from the store to the files.
-- uses: clean_listings, clean_listing_files
WITH listings AS (
    SELECT true AS is_old, $fields FROM clean_listings
    UNION ALL
    SELECT false, $fields FROM clean_listing_files
), amounts AS (
    FROM (SELECT is_old, price, area, bedrooms::DOUBLE AS bedrooms FROM listings)
    UNPIVOT (amount FOR feature IN (price, area, bedrooms))
), deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: ordered[(k * len(ordered) + 9) // 10]) AS cuts
    FROM (SELECT feature, list(amount ORDER BY amount) AS ordered FROM amounts WHERE is_old GROUP BY feature)
), binned AS (
    SELECT feature, is_old, len(list_filter(cuts, lambda cut: cut < amount))::VARCHAR AS bin
    FROM amounts JOIN deciles USING (feature)
    UNION ALL
    SELECT feature, is_old, coalesce(stated, 'Unknown')
    FROM listings
    UNPIVOT INCLUDE NULLS (stated FOR feature IN (type, subtype, kitchen, type_of_sale, state_of_building))
), counts AS (
    SELECT feature, bin, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
    FROM binned GROUP BY feature, bin
), shares AS (
    SELECT
        *,
        (old_rows + 0.5) / (sum(old_rows) OVER whole + 0.5 * count(*) OVER whole) AS old_share,
        (new_rows + 0.5) / (sum(new_rows) OVER whole + 0.5 * count(*) OVER whole) AS new_share
    FROM counts WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, count(*)::INT AS bins, sum((new_share - old_share) * ln(new_share / old_share)) AS drift
FROM shares
GROUP BY feature
HAVING sum(old_rows) > 0 AND sum(new_rows) > 0
