-- uses: break_delta, audit_loaded_transactions, break_rollups, summarize_what_if
SELECT report, (SELECT max(snapshot_date) FROM custodian_lots) AS run_date, row_count
FROM (
    SELECT 'full_recon' AS report, count(*) AS row_count FROM reconcile_positions
    UNION ALL SELECT 'breaks_only', count(*) FROM position_breaks
    UNION ALL SELECT 'new_breaks', count(*) FROM break_delta WHERE movement = 'new'
    UNION ALL SELECT 'fixed_breaks', count(*) FROM break_delta WHERE movement = 'fixed'
    UNION ALL SELECT 'load_audit', count(*) FROM audit_loaded_transactions
              WHERE load_date = (SELECT max(snapshot_date) FROM custodian_lots)
    UNION ALL SELECT 'by_category', count(*) FROM summarize_breaks
    UNION ALL SELECT 'by_account', count(*) FROM break_rollups WHERE entity_level = 'accounts'
    UNION ALL SELECT 'by_client', count(*) FROM break_rollups WHERE entity_level = 'clients'
    UNION ALL SELECT 'by_household', count(*) FROM break_rollups WHERE entity_level = 'households'
    UNION ALL SELECT 'what_if', count(*) FROM summarize_what_if
)
