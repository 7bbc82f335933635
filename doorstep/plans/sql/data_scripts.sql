-- The first script of each page that opens with the data assignment.
-- uses: page_scripts
SELECT * FROM page_scripts
WHERE starts_with(compact, 'window.classified=')
QUALIFY script_index = min(script_index) OVER (PARTITION BY page_id)
