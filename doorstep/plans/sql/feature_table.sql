-- The clean listings as model features.
-- uses: clean_listings
SELECT
    record_id,
    coalesce(code, avg(code) OVER ()) AS postal_code,
    coalesce(type, 'Unknown') AS type,
    coalesce(subtype, 'Unknown') AS subtype,
    price,
    bedrooms::DOUBLE AS bedrooms,
    area,
    coalesce(kitchen, 'Unknown') AS kitchen,
    fireplace::DOUBLE AS fireplace,
    frontages,
    garden::DOUBLE AS garden,
    garden_surface,
    terrace::DOUBLE AS terrace,
    terrace_surface,
    furnished::DOUBLE AS furnished,
    coalesce(type_of_sale, 'Unknown') AS type_of_sale,
    coalesce(state_of_building, 'Unknown') AS state_of_building,
    swimmingpool::DOUBLE AS swimmingpool,
    coalesce(id::DOUBLE, avg(id) OVER ()) AS id,
    cadastral_income,
    plot_surface
FROM (
    SELECT *, CASE WHEN regexp_full_match(postal_code, '[0-9]{1,15}') THEN postal_code::DOUBLE END AS code
    FROM clean_listings
)
