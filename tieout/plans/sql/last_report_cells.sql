-- The last cell of each node and category, hidden or not.
-- uses: report_nodes
SELECT reply_id, row_no, place, cell ->> 'category_id' AS category_id, json_type(cell, '$.value') AS kind, cell ->> 'value' AS text
FROM (SELECT reply_id, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM report_nodes)
QUALIFY place = max(place) OVER (PARTITION BY reply_id, row_no, category_id)
