-- One row per clean listing and category field.
-- uses: clean_listings
SELECT record_id, price, field_name, coalesce(stated, 'Unknown') AS field_value
FROM clean_listings
UNPIVOT INCLUDE NULLS (stated FOR field_name IN (type, subtype, kitchen, type_of_sale, state_of_building))
