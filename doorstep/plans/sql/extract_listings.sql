-- The records of the good pages.
-- uses: page_outcomes, script_records
SELECT page_id, crawl_date, category, $fields
FROM page_outcomes JOIN script_records USING (page_id)
WHERE outcome = 'ok' AND script_index = 11
