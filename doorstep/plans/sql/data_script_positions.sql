-- Positions of the data script per night.
-- uses: data_scripts
WITH counts AS (
    SELECT crawl_date, coalesce(script_index, -1) AS script_index, count(*) AS fetches
    FROM listing_pages LEFT JOIN data_scripts USING (page_id)
    WHERE status = 200
    GROUP BY ALL
), nights AS (
    SELECT
        crawl_date, sum(fetches) AS total,
        first(script_index ORDER BY fetches DESC, script_index) FILTER (script_index >= 0) AS most_frequent
    FROM counts GROUP BY crawl_date
)
SELECT counts.*, fetches / total AS share, script_index IS NOT DISTINCT FROM most_frequent AS usual
FROM counts JOIN nights USING (crawl_date)
