-- uses: reconcile_positions
WITH broken AS (
    SELECT 'units' AS metric, account_id, security_id FROM reconcile_positions WHERE NOT units_reconciled
    UNION
    SELECT 'mv', account_id, security_id FROM reconcile_positions WHERE NOT mv_reconciled
), cells AS (
    SELECT *, unnest((SELECT list(DISTINCT snapshot_date) FROM custodian_lots WHERE snapshot_date >= DATE '2025-03-19')) AS snapshot_date
    FROM broken
    WHERE account_id IS NOT NULL AND security_id IS NOT NULL
)
SELECT c.*, coalesce(sum(if(metric = 'units', l.units, l.mv_local)::DECIMAL(32, 8)), 0)::VARCHAR::DOUBLE AS total
FROM cells c
LEFT JOIN lots_without_nan l
  ON l.snapshot_date = c.snapshot_date AND l.account_code = c.account_id
 AND l.security_id = if(c.security_id = 'USD', 'CASH-ID', c.security_id)
GROUP BY c.metric, c.account_id, c.security_id, c.snapshot_date
QUALIFY bool_or(total <> 0) OVER (PARTITION BY c.metric, c.account_id, c.security_id)
