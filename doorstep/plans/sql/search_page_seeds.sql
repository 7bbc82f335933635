-- Every page number up to the night's last, and its fetches.
WITH seeds AS (
    SELECT crawl_date, category, unnest(generate_series(1, max(page_number)))::INT AS page_number
    FROM search_pages GROUP BY crawl_date, category
)
SELECT
    crawl_date, category, page_number,
    'https://www.homes.example/en/search/' || category || '/for-sale?countries=BE&page=' || page_number AS url,
    count(page_id) AS fetches,
    count(*) FILTER (status = 200) > 0 AS done
FROM seeds LEFT JOIN search_pages USING (crawl_date, category, page_number)
GROUP BY crawl_date, category, page_number
