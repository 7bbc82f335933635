-- Each link's first fetch within the hour, once both sides have arrived.
-- uses: listing_links
SELECT
    search_page_id, href, fetches.page_id, fetches.status,
    (epoch_us(fetches.fetched_at) - epoch_us(searches.fetched_at)) // 1000000 AS wait_seconds
FROM (SELECT DISTINCT search_page_id, href FROM listing_links)
JOIN search_pages AS searches ON searches.page_id = search_page_id
LEFT JOIN listing_pages AS fetches
    ON fetches.url = href
   AND epoch_us(fetches.fetched_at) - epoch_us(searches.fetched_at) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY search_page_id, href ORDER BY fetches.fetched_at, fetches.page_id) = 1
