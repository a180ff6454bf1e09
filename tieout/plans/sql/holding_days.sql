-- uses: reconcile_backfill, custodian_days
SELECT account_id, security_id, snapshot_date, day_no, previous_day, next_day,
       bool_or(NOT (units_reconciled AND mv_reconciled)) AS broken,
       bool_or(NOT units_reconciled) AS units_broken,
       bool_or(NOT price_reconciled) AS price_broken,
       max(mv_diff) AS mv_diff
FROM reconcile_backfill JOIN custodian_days USING (snapshot_date)
WHERE account_id IS NOT NULL AND security_id IS NOT NULL
GROUP BY ALL
