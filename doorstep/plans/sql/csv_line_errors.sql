-- Badly shaped lines, and the values that are there as text but null once typed.
-- uses: csv_lines, combine_category_files, load_listing_table
WITH stated AS (
    FROM combine_category_files UNPIVOT (raw_text FOR field_name IN ($fields))
), understood AS (
    FROM (SELECT line_id, COLUMNS(* EXCLUDE (line_id))::VARCHAR FROM load_listing_table)
    UNPIVOT (typed FOR field_name IN ($fields))
)
SELECT category, line_id, 'line' AS field_name, problem, line AS raw_text
FROM csv_lines WHERE problem IS NOT NULL
UNION ALL
SELECT category, line_id, field_name, CASE
    WHEN field_name IN ('fireplace', 'garden', 'terrace', 'furnished', 'swimmingpool') THEN 'bad_flag'
    ELSE 'bad_number'
END, raw_text
FROM stated ANTI JOIN understood USING (category, line_id, field_name)
