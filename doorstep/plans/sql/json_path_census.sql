-- Paths and types on the good pages.
-- uses: page_outcomes, json_nodes
SELECT
    json_path, json_type, count(DISTINCT page_id) AS fetches,
    min(crawl_date) AS first_date, max(crawl_date) AS last_date
FROM page_outcomes JOIN json_nodes USING (page_id)
WHERE outcome = 'ok' AND script_index = 11
GROUP BY json_path, json_type
