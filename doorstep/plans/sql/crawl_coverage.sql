-- Search fetches, links and their fate per night and category.
-- uses: followed_links
WITH searches AS (
    SELECT
        crawl_date, category, count(*) AS search_fetches,
        count(*) FILTER (status IS DISTINCT FROM 200) AS search_failed
    FROM search_pages GROUP BY crawl_date, category
), linked AS (
    SELECT *, min(crawl_date) OVER (PARTITION BY category, href) AS first_linked FROM followed_links
)
SELECT
    searches.*,
    count(href) AS links,
    count(DISTINCT href) AS urls,
    count(DISTINCT href) FILTER (first_linked = crawl_date) AS new_urls,
    count(DISTINCT href) FILTER (outcome IS NOT NULL) AS fetched_urls,
    count(DISTINCT href) FILTER (outcome = 'ok') AS ok_urls
FROM searches LEFT JOIN linked USING (crawl_date, category)
GROUP BY ALL
