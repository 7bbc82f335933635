-- The readable lines with their fields as text.
-- uses: csv_lines
SELECT
    category, line_id, ingest_date,
    cells[1] AS postal_code,
    cells[2] AS type,
    cells[3] AS subtype,
    cells[4] AS price,
    cells[5] AS bedrooms,
    cells[6] AS area,
    cells[7] AS kitchen,
    cells[8] AS fireplace,
    cells[9] AS frontages,
    cells[10] AS garden,
    cells[11] AS garden_surface,
    cells[12] AS terrace,
    cells[13] AS terrace_surface,
    cells[14] AS furnished,
    cells[15] AS type_of_sale,
    cells[16] AS state_of_building,
    cells[17] AS swimmingpool,
    cells[18] AS id,
    cells[19] AS cadastral_income,
    cells[20] AS plot_surface
FROM csv_lines
WHERE problem IS NULL OR problem = 'too_few_fields'
