-- Fill rates per night and field against those of the seven days before.
WITH nights AS (
    FROM (
        SELECT ingest_date, count(*) AS records, count(COLUMNS(* EXCLUDE (record_id, ingest_date, scraped_at)))
        FROM (SELECT DISTINCT * FROM raw_listings) GROUP BY ingest_date
    ) UNPIVOT (filled FOR field_name IN ($fields))
), rates AS (
    SELECT ingest_date, field_name, records, filled, filled / records AS fill_rate, (
        SELECT sum(filled) / sum(records) FROM nights AS earlier
        WHERE earlier.field_name = nights.field_name
          AND earlier.ingest_date BETWEEN nights.ingest_date - 7 AND nights.ingest_date - 1
    ) AS earlier_rate
    FROM nights
)
SELECT *, coalesce(fill_rate < earlier_rate / 2, false) AS alert FROM rates
