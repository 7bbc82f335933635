-- The listing links that are in neither crawl store.
-- uses: followed_links, crawl_houses, crawl_apartments
SELECT
    search_page_id, link_pos, crawl_date, category, href AS url,
    coalesce(outcome, 'never_fetched') AS reason
FROM followed_links
ANTI JOIN (FROM crawl_houses UNION ALL FROM crawl_apartments) USING (search_page_id, link_pos)
