-- Records in the data scripts of pages that failed.
-- uses: page_outcomes, data_scripts, script_records
SELECT page_id, script_index, $fields
FROM data_scripts JOIN script_records USING (page_id, script_index) JOIN page_outcomes USING (page_id)
WHERE outcome <> 'ok' AND list_contains(json_keys(document), 'property')
