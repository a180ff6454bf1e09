-- uses: reconcile_backfill
SELECT snapshot_date, account_id,
       count(*) FILTER (broken AND category = 'Cashlike') AS cashlike,
       count(*) FILTER (broken AND category = 'Marketable') AS marketable,
       count(*) FILTER (broken AND category = 'Non Marketable') AS non_marketable,
       count(*) FILTER (broken AND category = 'True PE') AS true_pe,
       count(*) FILTER (broken) AS total
FROM (SELECT *, NOT (units_reconciled AND mv_reconciled) AS broken FROM reconcile_backfill)
WHERE account_id IS NOT NULL
GROUP BY ALL
