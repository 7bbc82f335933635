-- Quantities with column means for the missing ones.
SELECT
    record_id,
    coalesce(price, avg(price) OVER ()) AS price,
    coalesce(bedrooms, avg(bedrooms) OVER ()) AS bedrooms,
    coalesce(area, avg(area) OVER ()) AS area,
    coalesce(frontages, avg(frontages) OVER ()) AS frontages,
    coalesce(garden_surface, avg(garden_surface) OVER ()) AS garden_surface,
    coalesce(terrace_surface, avg(terrace_surface) OVER ()) AS terrace_surface,
    coalesce(cadastral_income, avg(cadastral_income) OVER ()) AS cadastral_income,
    coalesce(plot_surface, avg(plot_surface) OVER ()) AS plot_surface,
    (8 - list_count([
        price, bedrooms, area, frontages, garden_surface, terrace_surface, cadastral_income, plot_surface
    ]))::INT AS missing_fields
FROM (SELECT DISTINCT * FROM raw_listings)
