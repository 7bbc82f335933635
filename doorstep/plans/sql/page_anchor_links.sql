-- The anchors of pages. Decodes the entities for "&" only, which are all that the tables hold.
WITH tags AS (
    SELECT page_id, unnest(found) AS tag, generate_subscripts(found, 1) AS tag_no
    FROM (
        SELECT page_id, regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?(-->|$)|<(script|style)\b.*?(</(script|style)|$)', '', 'g'),
            '(?i)<a\s("[^"]*"|''[^'']*''|[^>"''])*>'
        ) AS found
        FROM pages
    )
), hrefs AS (
    SELECT page_id, tag_no, list_filter(
        regexp_extract_all(tag[3:], '[^\s=>]+(\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*))?'),
        lambda attribute: regexp_matches(attribute, '(?i)^href\s*(=|$)')
    )[1] AS attribute
    FROM tags
)
SELECT
    page_id,
    (row_number() OVER (PARTITION BY page_id ORDER BY tag_no) - 1)::INT AS link_pos,
    regexp_replace(
        regexp_replace(attribute, '(?is)^href\s*=?\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3'),
        '&(amp|#38|#x26);', '&', 'g'
    ) AS href
FROM hrefs
WHERE attribute IS NOT NULL
