-- uses: last_report_cells, report_categories
SELECT reply_id, row_no, category_id,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND NOT is_time THEN text::DOUBLE END AS value_number,
       CASE WHEN kind = 'VARCHAR' THEN text END AS value_text,
       CASE WHEN is_time THEN epoch_ms(text::BIGINT) AT TIME ZONE 'UTC' END AS value_time
FROM (SELECT *, lower(category_id) = 'date' AND kind IN ('BIGINT', 'UBIGINT') AS is_time FROM last_report_cells)
SEMI JOIN report_categories USING (reply_id, category_id)
