-- Every value in the twelfth script and in any data script. Of a repeated key, only the last.
-- uses: page_scripts
WITH RECURSIVE nodes AS (
    SELECT page_id, script_index, '' AS json_path, document::JSON AS node
    FROM page_scripts
    WHERE document IS NOT NULL AND (script_index = 11 OR starts_with(compact, 'window.classified='))
    UNION ALL
    SELECT
        page_id, script_index,
        json_path || CASE json_type(node) WHEN 'ARRAY' THEN '[]' ELSE '.' || names[place] END,
        child
    FROM (
        SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS place
        FROM (
            SELECT *, json_keys(node) AS names,
                json_extract(node, '$.*') || json_extract(node, '$[*]') AS children
            FROM nodes
        )
    )
    WHERE json_type(node) = 'ARRAY' OR NOT list_contains(names[place + 1:], names[place])
)
SELECT page_id, script_index, json_path[2:] AS json_path, node ->> '$' AS json_text, CASE json_type(node)
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
END AS json_type
FROM nodes
WHERE starts_with(nodes.json_path, '.')
