-- The typed record of each script with valid JSON.
-- uses: script_fields
SELECT
    page_id,
    script_index,
    max(field_text) FILTER (field_name = 'postal_code') AS postal_code,
    max(field_text) FILTER (field_name = 'type') AS type,
    max(field_text) FILTER (field_name = 'subtype') AS subtype,
    max(field_text) FILTER (field_name = 'price')::DOUBLE AS price,
    max(field_text) FILTER (field_name = 'bedrooms')::BIGINT AS bedrooms,
    max(field_text) FILTER (field_name = 'area')::DOUBLE AS area,
    max(field_text) FILTER (field_name = 'kitchen') AS kitchen,
    max(field_text) FILTER (field_name = 'fireplace')::BOOLEAN AS fireplace,
    max(field_text) FILTER (field_name = 'frontages')::DOUBLE AS frontages,
    max(field_text) FILTER (field_name = 'garden')::BOOLEAN AS garden,
    max(field_text) FILTER (field_name = 'garden_surface')::DOUBLE AS garden_surface,
    max(field_text) FILTER (field_name = 'terrace')::BOOLEAN AS terrace,
    max(field_text) FILTER (field_name = 'terrace_surface')::DOUBLE AS terrace_surface,
    max(field_text) FILTER (field_name = 'furnished')::BOOLEAN AS furnished,
    max(field_text) FILTER (field_name = 'type_of_sale') AS type_of_sale,
    max(field_text) FILTER (field_name = 'state_of_building') AS state_of_building,
    max(field_text) FILTER (field_name = 'swimmingpool')::BOOLEAN AS swimmingpool,
    max(field_text) FILTER (field_name = 'id')::BIGINT AS id,
    max(field_text) FILTER (field_name = 'cadastral_income')::DOUBLE AS cadastral_income,
    max(field_text) FILTER (field_name = 'plot_surface')::DOUBLE AS plot_surface
FROM script_fields
GROUP BY page_id, script_index
