-- uses: report_cells
SELECT reply_id, row_no, levels, [if(level = depth, value_text, NULL) FOR level IN generate_series(1, levels)] AS level_names
FROM (SELECT *, max(depth) FILTER (NOT is_benchmark) OVER (PARTITION BY reply_id) AS levels FROM report_nodes)
LEFT JOIN (SELECT * FROM report_cells WHERE category_id = 'name') USING (reply_id, row_no)
WHERE reply_id IN (SELECT reply_id FROM report_categories WHERE category_id = 'name')
