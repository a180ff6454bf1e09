-- uses: reconcile_backfill
SELECT snapshot_date, category, mv_tolerance, count(*) AS positions,
       count(*) FILTER (mv_diff >= mv_tolerance) AS mv_breaks,
       count(DISTINCT account_id) FILTER (mv_diff >= mv_tolerance) AS accounts_affected
FROM (SELECT *, unnest([1, 10, 25, 50, 100, 1000]) AS mv_tolerance FROM reconcile_backfill)
GROUP BY ALL
