-- Every field path of the landed JSON objects, its kinds, and the lines that have a value there.
WITH nodes AS (
    SELECT source_file, line_number,
           replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '', 'g'), '"', '') AS field_path,
           CASE WHEN node.type = 'VARCHAR' THEN 'string'
                WHEN node.type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(node.type)
                ELSE 'number' END AS kind
    FROM event_lines, json_tree(try_cast(line_text AS JSON)) node
    WHERE node.fullkey LIKE '$.%' AND node.fullkey NOT LIKE '%]' AND node.type <> 'NULL'
)
SELECT field_path, string_agg(DISTINCT kind, ',' ORDER BY kind) AS json_kinds,
       count(DISTINCT (source_file, line_number)) AS line_count
FROM nodes
GROUP BY field_path
