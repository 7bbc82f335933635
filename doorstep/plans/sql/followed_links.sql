-- Each listing link with the outcome and the record of its night's last fetch.
-- uses: listing_links, page_outcomes, script_records
WITH last_fetches AS (
    SELECT page_id, crawl_date, url AS href FROM listing_pages
    QUALIFY row_number() OVER (PARTITION BY crawl_date, url ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT listing_links.*, outcome, $fields
FROM listing_links
LEFT JOIN last_fetches USING (crawl_date, href)
LEFT JOIN (SELECT page_id, outcome FROM page_outcomes) USING (page_id)
LEFT JOIN (FROM script_records WHERE script_index = 11) USING (page_id)
