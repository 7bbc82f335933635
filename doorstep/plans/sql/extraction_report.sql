-- Outcomes per night and category.
-- uses: page_outcomes
SELECT
    crawl_date, category, outcome, count(*) AS fetches, count(DISTINCT url) AS urls,
    count(*) / sum(count(*)) OVER (PARTITION BY crawl_date, category) AS share
FROM page_outcomes
GROUP BY crawl_date, category, outcome
