-- Every node of every report, read as a dated row of NAV measures.
-- uses: last_report_cells, report_categories
WITH cells AS (
    SELECT *,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try(epoch_ms(text::BIGINT)::DATE)
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE) END AS day,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, '-?\d+(\.\d+)?') THEN text::DOUBLE END AS number
    FROM last_report_cells SEMI JOIN report_categories USING (reply_id, category_id)
)
SELECT reply_id, row_no,
       last(day ORDER BY place) FILTER (lower(category_id) = 'date') AS nav_date,
       max(number) FILTER (category_id = 'net-deposits') AS net_deposits,
       max(number) FILTER (category_id = 'net-additions') AS net_additions,
       max(number) FILTER (category_id = 'gain') AS gain,
       max(number) FILTER (category_id = 'fees') AS fees,
       max(number) FILTER (category_id = 'expenses') AS expenses,
       max(number) FILTER (category_id = 'market-value-eop') AS market_value_eop,
       max(number) FILTER (category_id = 'total-return') AS total_return
FROM report_nodes LEFT JOIN cells USING (reply_id, row_no)
GROUP BY ALL
