-- uses: reconcile_backfill
SELECT * EXCLUDE (snapshot_date)
FROM reconcile_backfill
WHERE snapshot_date = (SELECT max(snapshot_date) FROM custodian_lots)
