-- uses: reconcile_positions
SELECT account_id, security_id, units_book::DECIMAL(32, 8) - units_custodian::DECIMAL(32, 8) AS surplus
FROM reconcile_positions
WHERE account_id IS NOT NULL AND security_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY account_id, security_id) = 1 AND NOT units_reconciled
