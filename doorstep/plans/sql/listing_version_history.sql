-- Runs of equal captures per listing.
WITH marked AS (
    SELECT *, row($fields) IS DISTINCT FROM
        lag(row($fields)) OVER (PARTITION BY id ORDER BY scraped_at, record_id) AS differs
    FROM (SELECT DISTINCT * FROM raw_listings WHERE id IS NOT NULL)
), numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY id ORDER BY scraped_at, record_id)::INT AS version_no
    FROM marked
), runs AS (
    SELECT version_no, min(scraped_at) AS valid_from, count(*) AS records, $fields
    FROM numbered GROUP BY ALL
)
SELECT
    version_no, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    records, $fields
FROM runs
