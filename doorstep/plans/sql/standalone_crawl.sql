-- Links of either category whose page holds valid JSON.
-- uses: followed_links
SELECT $fields FROM followed_links WHERE outcome IN ('ok', 'incomplete')
