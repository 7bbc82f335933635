-- The payload of each answered page's twelfth script.
-- uses: page_scripts
SELECT page_id, count(script_index)::INT AS script_count, max(payload) FILTER (script_index = 11) AS payload
FROM listing_pages LEFT JOIN page_scripts USING (page_id)
WHERE status = 200
GROUP BY page_id
