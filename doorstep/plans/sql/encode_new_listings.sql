-- The files' records under the store's encodings.
-- uses: clean_listings, clean_category_values, load_listing_table
WITH learned AS (
    SELECT field_name, field_value, sum(price) AS s, count(*) AS n FROM clean_category_values GROUP BY ALL
), arriving AS (
    SELECT category, line_id, field_name, coalesce(
        stated, CASE WHEN field_name IN ('kitchen', 'state_of_building') THEN 'NO_INFO' ELSE 'Unknown' END
    ) AS field_value
    FROM load_listing_table
    UNPIVOT INCLUDE NULLS (stated FOR field_name IN (type, subtype, kitchen, type_of_sale, state_of_building))
), encodings AS (
    SELECT *, (coalesce(s, 0) + (SELECT avg(price) FROM clean_listings)) / (coalesce(n, 0) + 1) AS encoded
    FROM arriving LEFT JOIN learned USING (field_name, field_value)
)
SELECT
    category,
    line_id,
    max(encoded) FILTER (field_name = 'type') AS type_enc,
    max(encoded) FILTER (field_name = 'subtype') AS subtype_enc,
    max(encoded) FILTER (field_name = 'kitchen') AS kitchen_enc,
    max(encoded) FILTER (field_name = 'type_of_sale') AS type_of_sale_enc,
    max(encoded) FILTER (field_name = 'state_of_building') AS state_of_building_enc,
    (count(*) - count(n))::INT AS unseen_fields
FROM encodings
GROUP BY category, line_id
