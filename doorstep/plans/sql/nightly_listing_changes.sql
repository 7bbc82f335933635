-- Each listing's nightly state against its state before.
WITH states AS (
    SELECT id, ingest_date, row($fields) AS state FROM raw_listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, ingest_date ORDER BY scraped_at DESC, record_id DESC) = 1
), compared AS (
    SELECT
        ingest_date,
        ingest_date = min(ingest_date) OVER (PARTITION BY id) AS is_first,
        ingest_date = max(ingest_date) OVER (PARTITION BY id) AS is_last,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY ingest_date) AS differs
    FROM states
)
SELECT
    ingest_date,
    count(*) AS listings,
    count(*) FILTER (is_first) AS n_new,
    count(*) FILTER (differs AND NOT is_first) AS n_changed,
    count(*) FILTER (NOT differs) AS n_unchanged,
    count(*) FILTER (is_last) AS n_last_seen
FROM compared
GROUP BY ingest_date
