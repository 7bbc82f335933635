-- Linked urls without a good last fetch. A url's fetches are numbered from the latest.
-- uses: listing_links, page_outcomes
WITH fetches AS (
    SELECT url, status, outcome,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS age
    FROM listing_pages JOIN page_outcomes USING (page_id, url)
), attempts AS (
    SELECT
        url,
        max(status) FILTER (age = 1) AS last_status,
        max(outcome) FILTER (age = 1) AS last_outcome,
        coalesce(min(age) FILTER (outcome = 'ok') - 1, count(*)) AS failed
    FROM fetches GROUP BY url
)
SELECT url, coalesce(last_outcome, 'never_fetched') AS reason, coalesce(failed, 0) AS failures, last_linked
FROM (SELECT href AS url, max(crawl_date) AS last_linked FROM listing_links GROUP BY href)
LEFT JOIN attempts USING (url)
WHERE reason <> 'ok' AND coalesce(last_status, 0) NOT IN (404, 410)
