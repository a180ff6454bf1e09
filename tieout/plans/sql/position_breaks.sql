-- uses: reconcile_positions
SELECT *, false AS reconciled FROM reconcile_positions WHERE NOT (units_reconciled AND mv_reconciled)
