-- uses: compare_versions
SELECT *
FROM compare_versions
WHERE NOT (net_deposits_reconciled AND net_additions_reconciled AND gain_reconciled AND fees_reconciled
           AND expenses_reconciled AND market_value_eop_reconciled AND total_return_reconciled)
