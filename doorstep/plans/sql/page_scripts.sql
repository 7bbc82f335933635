-- Every script of every answered listing page, without white space, and its payload.
WITH found AS (
    SELECT page_id, list_filter(
        regexp_extract_all(html, '(?is)<!--.*?(-->|$)|<script\b[^>]*>.*?(</script\s*>|$)'),
        lambda element: NOT starts_with(element, '<!--')
    ) AS elements
    FROM listing_pages WHERE status = 200
), scripts AS (
    SELECT
        page_id,
        (generate_subscripts(elements, 1) - 1)::INT AS script_index,
        regexp_replace(
            regexp_replace(unnest(elements), '(?is)^<[^>]*>(.*?)(</script\s*>)?$', '\1'),
            '[\pZ\t-\r\x1c-\x1f\x{85}]', '', 'g'
        ) AS compact
    FROM found
), payloads AS (
    SELECT *, regexp_replace(compact, 'window.classified=', '', 'g')[:-2] AS payload FROM scripts
)
-- DuckDB also accepts trailing commas, NaN and Infinity, which standard JSON does not.
SELECT *, CASE
    WHEN json_valid(payload)
     AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),[\]}]|nan|inf')
    THEN payload
END AS document
FROM payloads
