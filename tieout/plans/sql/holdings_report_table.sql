-- uses: report_cells
SELECT reply_id, row_no, entity_level, entity_id, depth, is_benchmark,
       max(value_text) FILTER (category_id = 'name') AS item_name,
       max(value_time) AS as_of,
       max(value_number) FILTER (category_id = 'market-value') AS market_value,
       max(value_number) FILTER (category_id = 'quantity') AS quantity,
       max(value_number) FILTER (category_id = 'return-mtd') AS return_mtd,
       max(value_number) FILTER (category_id = 'return-ytd') AS return_ytd
FROM report_nodes JOIN service_replies USING (reply_id) LEFT JOIN report_cells USING (reply_id, row_no)
WHERE endpoint = 'holdings'
GROUP BY ALL
