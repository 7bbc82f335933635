-- Nulls per field before and after cleaning.
-- uses: clean_listings
SELECT stage, field_name, row_count - filled AS null_count, row_count, 20 AS column_count
FROM (
    SELECT 'raw' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM (SELECT $fields FROM raw_listings)
    UNION ALL
    SELECT 'clean', count(*), count(COLUMNS(*)) FROM (SELECT $fields FROM clean_listings)
) UNPIVOT (filled FOR field_name IN ($fields))
