-- The record lines of both files, cut into unquoted cells, with the problem of their shape.
WITH cut AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ) AS raw_cells
    FROM (
        SELECT 'house' AS category, * FROM house_csv
        UNION ALL
        SELECT 'apartment', * FROM apartment_csv
    )
    WHERE line <> ''
)
SELECT
    category, line_id, ingest_date, line,
    list_transform(raw_cells, lambda cell: CASE
        WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null') THEN cell
    END) AS cells,
    CASE
        WHEN len(string_split(line, '"')) % 2 = 0 THEN 'open_quote'
        WHEN len(raw_cells) > 20 THEN 'too_many_fields'
        WHEN len(raw_cells) < 20 THEN 'too_few_fields'
    END AS problem
FROM cut
WHERE raw_cells[1] <> 'Postcode'
