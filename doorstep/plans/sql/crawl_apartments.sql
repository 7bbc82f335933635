-- Apartment links whose page describes a property.
-- uses: followed_links
SELECT search_page_id, link_pos, crawl_date, $fields
FROM followed_links
WHERE category = 'apartment' AND outcome = 'ok'
