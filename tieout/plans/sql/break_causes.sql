-- uses: reconcile_positions
SELECT account_id, security_id,
       CASE WHEN count(DISTINCT coalesce(position_date::VARCHAR, 'none')) > 1 THEN 'date_mismatch'
            WHEN count(*) FILTER (units_book <> 0 OR mv_book <> 0) = 0 THEN 'custodian_only'
            WHEN count(*) FILTER (units_custodian <> 0 OR mv_custodian <> 0) = 0 THEN 'book_only'
            WHEN count(DISTINCT price_custodian) > 1 THEN 'split_price'
            WHEN bool_or(NOT units_reconciled) THEN 'units'
            WHEN bool_or(NOT price_reconciled) THEN 'price'
            ELSE 'value' END AS cause,
       count(*) AS recon_rows, max(mv_diff) AS max_mv_diff
FROM reconcile_positions
WHERE account_id IS NOT NULL AND security_id IS NOT NULL
GROUP BY account_id, security_id
HAVING bool_or(NOT (units_reconciled AND mv_reconciled))
