-- uses: entity_nav_rows
SELECT environment, entity_level, entity_key, nav_date,
       unnest(['net_deposits', 'net_additions', 'gain', 'fees', 'expenses', 'market_value_eop', 'total_return']) AS measure,
       unnest([net_deposits, net_additions, gain, fees, expenses, market_value_eop, total_return]) AS measure_value
FROM entity_nav_rows
