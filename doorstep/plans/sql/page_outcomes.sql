-- The first thing that went wrong with each fetch.
-- uses: page_scripts
SELECT page_id, crawl_date, category, url, CASE
    WHEN status IS NULL THEN 'exception'
    WHEN status <> 200 THEN 'http_error'
    WHEN payload IS NULL THEN 'no_script'
    WHEN document IS NULL THEN 'bad_json'
    WHEN NOT list_contains(json_keys(document), 'property') THEN 'incomplete'
    ELSE 'ok'
END AS outcome
FROM listing_pages LEFT JOIN (FROM page_scripts WHERE script_index = 11) USING (page_id)
