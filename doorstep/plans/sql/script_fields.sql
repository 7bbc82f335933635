-- For each script with valid JSON and each listing field: its state, and its text if it is filled.
-- uses: page_scripts, json_nodes
WITH wanted AS (
    SELECT page_id, script_index, unnest([
        ('postal_code', 'string', 'property.location.postalCode'),
        ('type', 'string', 'property.type'),
        ('subtype', 'string', 'property.subtype'),
        ('price', 'double', 'price.mainValue'),
        ('bedrooms', 'bigint', 'property.bedroomCount'),
        ('area', 'double', 'property.netHabitableSurface'),
        ('kitchen', 'string', 'property.kitchen.type'),
        ('fireplace', 'boolean', 'property.fireplaceExists'),
        ('frontages', 'double', 'property.building.facadeCount'),
        ('garden', 'boolean', 'property.hasGarden'),
        ('garden_surface', 'double', 'property.gardenSurface'),
        ('terrace', 'boolean', 'property.hasTerrace'),
        ('terrace_surface', 'double', 'property.terraceSurface'),
        ('furnished', 'boolean', 'transaction.sale.isFurnished'),
        ('type_of_sale', 'string', 'transaction.subtype'),
        ('state_of_building', 'string', 'property.building.condition'),
        ('swimmingpool', 'boolean', 'property.hasSwimmingPool'),
        ('id', 'bigint', 'id'),
        ('cadastral_income', 'double', 'transaction.sale.cadastralIncome'),
        ('plot_surface', 'double', 'property.land.surface')
    ]::STRUCT(field_name VARCHAR, field_type VARCHAR, json_path VARCHAR)[], recursive := true)
    FROM page_scripts
    WHERE document IS NOT NULL AND (script_index = 11 OR starts_with(compact, 'window.classified='))
), found AS (
    SELECT *, CASE
        WHEN regexp_full_match(json_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(json_text AS DOUBLE)
    END AS amount
    FROM wanted LEFT JOIN json_nodes USING (page_id, script_index, json_path)
)
SELECT page_id, script_index, field_name, CASE
    WHEN json_type IS NULL THEN 'absent'
    WHEN json_type = 'null' THEN 'null'
    WHEN json_type = 'string' AND json_text = '' THEN 'falsy'
    WHEN json_type <> 'string' AND (amount = 0 OR json_text IN ('false', '[]', '{}')) THEN 'falsy'
    WHEN json_type IN ('object', 'list') OR (json_type = 'boolean') <> (field_type = 'boolean') THEN 'unfit'
    WHEN field_type IN ('string', 'boolean') THEN 'filled'
    WHEN isfinite(amount) AND (field_type = 'double' OR amount = floor(amount)) THEN 'filled'
    ELSE 'unfit'
END AS state, CASE WHEN state = 'filled' THEN json_text END AS field_text
FROM found
