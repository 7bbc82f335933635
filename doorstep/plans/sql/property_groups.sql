-- The ids that each id reaches through shared fingerprints.
WITH RECURSIVE prints AS (
    SELECT DISTINCT id, dense_rank() OVER (
        ORDER BY postal_code, type, bedrooms, area, cadastral_income, subtype, frontages, plot_surface
    ) AS fingerprint
    FROM raw_listings
    WHERE id IS NOT NULL AND postal_code IS NOT NULL AND type IS NOT NULL
      AND bedrooms IS NOT NULL AND area IS NOT NULL AND cadastral_income IS NOT NULL
), reach AS (
    SELECT DISTINCT id, id AS other FROM raw_listings WHERE id IS NOT NULL
    UNION
    SELECT reach.id, far.id
    FROM reach JOIN prints AS near ON near.id = reach.other JOIN prints AS far USING (fingerprint)
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
