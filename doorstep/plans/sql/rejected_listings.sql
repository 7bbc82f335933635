-- The distinct records that are not among the clean ones.
-- uses: dedupe_listings, clean_listings
SELECT record_id, concat_ws(
    ',',
    CASE WHEN price IS NULL THEN 'no_price' END,
    CASE WHEN area IS NULL THEN 'no_area' END,
    CASE WHEN bedrooms IS NULL THEN 'no_bedrooms' END,
    CASE WHEN postal_code IS NULL THEN 'no_postcode' END,
    CASE WHEN regexp_matches(postal_code, '[A-Za-z]') THEN 'letter_in_postcode' END
) AS reasons, $fields
FROM dedupe_listings ANTI JOIN clean_listings USING (record_id)
