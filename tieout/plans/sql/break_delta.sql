-- uses: position_breaks, custodian_days
WITH previous AS (
    SELECT * EXCLUDE (snapshot_date), false AS reconciled
    FROM reconcile_backfill
    WHERE NOT (units_reconciled AND mv_reconciled) AND snapshot_date = (SELECT max(previous_day) FROM custodian_days)
)
SELECT 'new' AS movement, a.*
FROM position_breaks a
ANTI JOIN previous b ON a.account_id IS NOT DISTINCT FROM b.account_id AND a.security_id IS NOT DISTINCT FROM b.security_id
UNION ALL
SELECT 'fixed', a.*
FROM previous a
ANTI JOIN position_breaks b ON a.account_id IS NOT DISTINCT FROM b.account_id AND a.security_id IS NOT DISTINCT FROM b.security_id
