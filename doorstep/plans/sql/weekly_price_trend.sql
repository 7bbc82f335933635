-- Weekly medians over each listing's last capture of the week.
WITH offers AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(scraped_at)))::DATE AS week_start
    FROM raw_listings
    WHERE id IS NOT NULL AND price > 0 AND area > 0
    QUALIFY row_number() OVER (PARTITION BY id, week_start ORDER BY scraped_at DESC, record_id DESC) = 1
), medians AS (
    SELECT
        week_start, coalesce(type, 'Unknown') AS type, count(*) AS listings,
        median(price / area) AS median_price_per_m2
    FROM offers GROUP BY 1, 2
)
SELECT this.*, this.median_price_per_m2 / earlier.median_price_per_m2 AS week_ratio
FROM medians AS this
LEFT JOIN medians AS earlier ON earlier.type = this.type AND earlier.week_start = this.week_start - 7
