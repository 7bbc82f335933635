-- Encodings over the rows before, in the order of the MD5 digests.
-- uses: clean_category_values
WITH encodings AS (
    SELECT record_id, field_name,
        (coalesce(sum(price) OVER earlier, 0) + avg(price) OVER ()) / (count(*) OVER earlier + 1) AS encoded
    FROM clean_category_values
    WINDOW earlier AS (PARTITION BY field_name, field_value ORDER BY md5(record_id::VARCHAR), record_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    record_id,
    max(encoded) FILTER (field_name = 'type') AS type_enc,
    max(encoded) FILTER (field_name = 'subtype') AS subtype_enc,
    max(encoded) FILTER (field_name = 'kitchen') AS kitchen_enc,
    max(encoded) FILTER (field_name = 'type_of_sale') AS type_of_sale_enc,
    max(encoded) FILTER (field_name = 'state_of_building') AS state_of_building_enc
FROM encodings
GROUP BY record_id
