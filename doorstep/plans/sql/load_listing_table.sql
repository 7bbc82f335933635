-- The readable lines with their fields typed.
-- uses: combine_category_files
WITH numbers AS (
    SELECT category, line_id, CASE
        WHEN regexp_full_match(COLUMNS(* EXCLUDE (category, line_id)), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         AND isfinite(try_cast(COLUMNS(* EXCLUDE (category, line_id)) AS DOUBLE))
        THEN try_cast(COLUMNS(* EXCLUDE (category, line_id)) AS DOUBLE)
    END
    FROM (
        SELECT
            category, line_id, price, bedrooms, area, frontages, garden_surface, terrace_surface,
            id, cadastral_income, plot_surface
        FROM combine_category_files
    )
), flags AS (
    SELECT category, line_id, MAP {'True': true, '1': true, 'False': false, '0': false}[
        COLUMNS(['fireplace', 'garden', 'terrace', 'furnished', 'swimmingpool'])
    ]
    FROM combine_category_files
), texts AS (
    SELECT category, line_id, ingest_date, postal_code, type, subtype, kitchen, type_of_sale, state_of_building
    FROM combine_category_files
)
SELECT category, line_id, ingest_date, $fields
FROM texts
JOIN flags USING (category, line_id)
JOIN (
    SELECT * REPLACE (
        CASE WHEN bedrooms = floor(bedrooms) THEN try_cast(bedrooms AS BIGINT) END AS bedrooms,
        CASE WHEN id = floor(id) THEN try_cast(id AS BIGINT) END AS id
    ) FROM numbers
) USING (category, line_id)
