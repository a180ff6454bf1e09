-- uses: holdings_report_table
WITH nodes AS (
    SELECT reply_id, row_no, path, h.depth, market_value,
           coalesce(lead(h.depth) OVER (PARTITION BY reply_id ORDER BY row_no), 0) <= h.depth AS is_leaf
    FROM holdings_report_table h JOIN report_nodes USING (reply_id, row_no)
    WHERE NOT h.is_benchmark
), summed AS (
    SELECT g.reply_id, g.row_no, g.depth, count(*) AS leaves, g.market_value AS stated_value,
           coalesce(sum(l.market_value::DECIMAL(32, 4)), 0) AS total
    FROM nodes g JOIN nodes l ON l.reply_id = g.reply_id AND l.path[:len(g.path)] = g.path
    WHERE l.is_leaf AND NOT g.is_leaf
    GROUP BY ALL
)
SELECT * EXCLUDE (total), total::VARCHAR::DOUBLE AS leaf_value, (stated_value::DECIMAL(32, 4) - total)::VARCHAR::DOUBLE AS difference
FROM summed
WHERE abs(difference) > 1
