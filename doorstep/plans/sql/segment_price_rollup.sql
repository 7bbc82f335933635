-- Every row counted once at each depth.
-- uses: clean_listings
SELECT
    depth,
    CASE WHEN depth >= 1 THEN coalesce(type, 'Unknown') ELSE 'ALL' END AS type,
    CASE WHEN depth >= 2 THEN coalesce(subtype, 'Unknown') ELSE 'ALL' END AS subtype,
    CASE WHEN depth >= 3 THEN state_of_building ELSE 'ALL' END AS state_of_building,
    count(*) AS row_count, avg(price) AS mean_price, sum(price) / sum(area) AS price_per_m2,
    avg(garden) AS garden_share, avg(terrace) AS terrace_share, avg(swimmingpool) AS pool_share
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM clean_listings WHERE price > 0 AND area > 0)
GROUP BY 1, 2, 3, 4
