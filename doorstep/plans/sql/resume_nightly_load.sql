-- The ledger: each night's records, and those among them that no earlier night had.
-- uses: crawl_houses, crawl_apartments
WITH first_seen AS (
    SELECT min(crawl_date) AS first_date, $fields
    FROM (FROM crawl_houses UNION ALL FROM crawl_apartments) GROUP BY ALL
)
SELECT
    night AS crawl_date,
    (SELECT count(*) FROM crawl_houses WHERE crawl_date = night) AS house_records,
    (SELECT count(*) FROM crawl_apartments WHERE crawl_date = night) AS apartment_records,
    (SELECT count(*) FROM first_seen WHERE first_date = night) AS added,
    (SELECT count(*) FROM first_seen WHERE first_date <= night) AS store_rows,
    (SELECT count(price + area + bedrooms) FROM first_seen
     WHERE first_date <= night AND NOT regexp_matches(postal_code, '[A-Za-z]')) AS clean_rows
FROM (SELECT DISTINCT crawl_date AS night FROM search_pages)
