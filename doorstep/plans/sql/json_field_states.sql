-- The states of each field on the good pages.
-- uses: page_outcomes, script_fields
SELECT
    category, field_name,
    count(*) FILTER (state = 'absent') AS n_absent,
    count(*) FILTER (state = 'null') AS n_null,
    count(*) FILTER (state = 'falsy') AS n_falsy,
    count(*) FILTER (state = 'unfit') AS n_unfit,
    count(*) FILTER (state = 'filled') AS n_filled
FROM page_outcomes JOIN script_fields USING (page_id)
WHERE outcome = 'ok' AND script_index = 11
GROUP BY category, field_name
