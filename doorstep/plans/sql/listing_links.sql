-- Anchors that lead to a listing of the search page's own category.
-- uses: search_page_anchors
SELECT page_id AS search_page_id, link_pos, crawl_date, category, href
FROM search_page_anchors JOIN search_pages USING (page_id)
WHERE contains(href, 'classified/' || category || '/')
