-- Outcomes per ten minutes once all pages have arrived.
-- uses: page_outcomes
SELECT
    time_bucket(INTERVAL 10 MINUTES, fetched_at) AS interval_start,
    category,
    count(*) AS fetches,
    count(*) FILTER (outcome IN ('exception', 'http_error')) AS fetch_failed,
    count(*) FILTER (outcome IN ('no_script', 'bad_json', 'incomplete')) AS parse_failed,
    count(*) FILTER (outcome = 'ok') AS extracted,
    4 * count(*) FILTER (outcome <> 'ok') > count(*) AS alert
FROM listing_pages JOIN page_outcomes USING (page_id, category)
GROUP BY 1, 2
