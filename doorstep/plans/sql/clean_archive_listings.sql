-- The cleaning rules applied to the export, where a postcode may be missing.
SELECT * REPLACE (
    coalesce(fireplace, false)::INT AS fireplace,
    coalesce(garden, false)::INT AS garden,
    coalesce(terrace, false)::INT AS terrace,
    coalesce(furnished, false)::INT AS furnished,
    coalesce(swimmingpool, false)::INT AS swimmingpool,
    coalesce(frontages, 0) AS frontages,
    coalesce(garden_surface, 0) AS garden_surface,
    coalesce(terrace_surface, 0) AS terrace_surface,
    coalesce(kitchen, 'NO_INFO') AS kitchen,
    coalesce(state_of_building, 'NO_INFO') AS state_of_building
)
FROM (
    SELECT DISTINCT
        postal_code, type, subtype, price, bedrooms, area, kitchen, fireplace, frontages, garden,
        garden_surface, terrace, terrace_surface, furnished, type_of_sale, state_of_building,
        swimmingpool, id
    FROM archive_listings
)
WHERE price IS NOT NULL AND area IS NOT NULL AND bedrooms IS NOT NULL
  AND NOT regexp_matches(coalesce(postal_code, ''), '[A-Za-z]')
