-- uses: compare_versions
SELECT entity_level, nav_date, measure, count(*) AS compared, count(*) FILTER (NOT passes) AS breaks,
       coalesce(sum(abs(diff)) FILTER (NOT passes), 0) AS total_abs_diff,
       coalesce(max(abs(diff)) FILTER (NOT passes), 0) AS max_abs_diff,
       first(entity_key ORDER BY abs(diff) DESC, entity_key) FILTER (NOT passes) AS worst_entity
FROM (
    SELECT entity_level, entity_key, nav_date,
           unnest(['net_deposits', 'net_additions', 'gain', 'fees', 'expenses', 'market_value_eop', 'total_return']) AS measure,
           unnest([net_deposits_diff, net_additions_diff, gain_diff, fees_diff, expenses_diff, market_value_eop_diff,
                   total_return_diff]) AS diff,
           unnest([net_deposits_reconciled, net_additions_reconciled, gain_reconciled, fees_reconciled, expenses_reconciled,
                   market_value_eop_reconciled, total_return_reconciled]) AS passes
    FROM compare_versions
    WHERE entity_key IS NOT NULL AND nav_date IS NOT NULL
)
GROUP BY ALL
