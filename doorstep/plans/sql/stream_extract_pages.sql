-- Records and failures once all pages have arrived.
-- uses: page_outcomes, extract_listings
SELECT page_id, crawl_date, url, outcome, $fields
FROM page_outcomes LEFT JOIN extract_listings USING (page_id, crawl_date)
