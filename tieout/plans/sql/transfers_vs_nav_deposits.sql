-- uses: value_transfers, clean_nav_history
WITH transferred AS (
    SELECT custodian_account_id AS account_id, date_trunc('month', trade_date)::DATE AS month_start,
           coalesce(sum(value_cad::DECIMAL(32, 4)), 0) AS moved, count(value_cad) < count(*) AS has_unvalued
    FROM value_transfers
    WHERE route IN ('own_rate', 'table_rate') AND custodian_account_id IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT entity_key AS account_id, date_trunc('month', nav_date)::DATE AS month_start,
           sum(net_deposits::DECIMAL(32, 4)) AS deposits
    FROM clean_nav_history
    WHERE environment = 'production' AND entity_level = 'accounts'
    GROUP BY ALL
)
SELECT account_id, month_start, moved::VARCHAR::DOUBLE AS transfers_cad, deposits::VARCHAR::DOUBLE AS nav_deposits,
       (deposits - moved)::VARCHAR::DOUBLE AS difference,
       CASE WHEN deposits IS NULL THEN 'no_nav' WHEN has_unvalued THEN 'unvalued'
            WHEN abs(deposits - moved) > 1 THEN 'break' ELSE 'ok' END AS status
FROM transferred LEFT JOIN reported USING (account_id, month_start)
