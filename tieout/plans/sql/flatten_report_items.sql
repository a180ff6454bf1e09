-- uses: report_nodes
SELECT n.reply_id, n.row_no, p.row_no AS parent_row_no, n.depth, n.is_benchmark, len(n.cells)::INTEGER AS cell_count
FROM report_nodes n LEFT JOIN report_nodes p ON p.reply_id = n.reply_id AND p.path = array_pop_back(n.path)
