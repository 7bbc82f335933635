-- The clean table once all lines have arrived.
-- uses: clean_listing_files
SELECT * FROM clean_listing_files
