-- The nodes of all reports, with their cells and their path from the top.
-- uses: parsed_reports
WITH RECURSIVE tree AS (
    SELECT reply_id, json_object('items', report -> 'items') AS node, []::BIGINT[] AS path, 0 AS depth, false AS is_benchmark
    FROM parsed_reports
    UNION ALL
    SELECT reply_id, child, path || [place], depth + (place <= len(items))::INTEGER, is_benchmark OR place > len(items)
    FROM (
        SELECT *, unnest(items || benchmarks) AS child, generate_subscripts(items || benchmarks, 1) AS place
        FROM (SELECT *, json_extract(node, '$.items[*]') AS items, json_extract(node, '$.benchmarks[*]') AS benchmarks FROM tree)
    )
)
SELECT reply_id, (row_number() OVER (PARTITION BY reply_id ORDER BY path))::INTEGER AS row_no, path, depth, is_benchmark,
       json_extract(node, '$.data[*]') AS cells
FROM tree
WHERE len(path) > 0
