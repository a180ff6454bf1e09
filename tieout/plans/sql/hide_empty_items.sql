-- uses: last_report_cells
WITH numeric_categories AS (
    SELECT reply_id, category ->> 'id' AS category_id
    FROM (
        SELECT reply_id, unnest(json_extract(report, '$.categories[*]')) AS category
        FROM parsed_reports
        WHERE json_extract(request, '$.display_data.hide_empty_rows')::VARCHAR = 'true'
    )
    WHERE (category ->> 'value_type') IN ('decimal', 'integer')
), filled AS (
    SELECT DISTINCT reply_id, row_no, true AS has_value
    FROM last_report_cells JOIN numeric_categories USING (reply_id, category_id)
    WHERE kind = 'VARCHAR' AND text <> '' OR kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(text AS DOUBLE) <> 0
)
SELECT reply_id, row_no, depth, (row_number() OVER (PARTITION BY reply_id ORDER BY row_no))::INTEGER AS shown_no
FROM report_nodes LEFT JOIN filled USING (reply_id, row_no)
WHERE has_value OR reply_id NOT IN (SELECT reply_id FROM numeric_categories)
