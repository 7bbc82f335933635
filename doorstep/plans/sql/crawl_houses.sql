-- House links whose page holds valid JSON.
-- uses: followed_links
SELECT search_page_id, link_pos, crawl_date, $fields
FROM followed_links
WHERE category = 'house' AND outcome IN ('ok', 'incomplete')
