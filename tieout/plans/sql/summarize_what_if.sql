-- uses: reconcile_positions, build_hierarchy
SELECT household_id, count(*) AS positions,
       count(*) FILTER (NOT units_reconciled) AS units_breaks,
       count(*) FILTER (NOT price_reconciled) AS price_breaks,
       count(*) FILTER (abs(mv_book - mv_custodian) >= 50) AS mv_breaks,
       count(*) FILTER (NOT units_reconciled OR NOT price_reconciled OR abs(mv_book - mv_custodian) >= 50) AS any_breaks
FROM reconcile_positions JOIN build_hierarchy USING (account_id)
WHERE household_id IS NOT NULL
GROUP BY ALL
