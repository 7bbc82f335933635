-- The errors of three simple guesses on every fifth record.
-- uses: clean_listings
WITH train AS (
    FROM clean_listings WHERE record_id % 5 <> 0
), rates AS (
    SELECT postal_code, sum(price) / sum(area) AS rate FROM train WHERE area > 0 GROUP BY postal_code
), errors AS (
    SELECT
        count(*) AS test_rows,
        avg(abs(price - (SELECT avg(price) FROM train))) AS mean,
        avg(abs(price - (SELECT median(price) FROM train))) AS median,
        avg(abs(price - area * coalesce(rate, (SELECT sum(price) / sum(area) FROM train WHERE area > 0))))
            AS postcode_area
    FROM clean_listings LEFT JOIN rates USING (postal_code)
    WHERE record_id % 5 = 0
)
SELECT predictor, test_rows, mae
FROM errors UNPIVOT INCLUDE NULLS (mae FOR predictor IN (mean, median, postcode_area))
