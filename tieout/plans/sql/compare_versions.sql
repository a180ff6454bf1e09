-- uses: entity_nav_rows
SELECT coalesce(b.entity_level, t.entity_level) AS entity_level, coalesce(b.entity_key, t.entity_key) AS entity_key,
       coalesce(b.nav_date, t.nav_date) AS nav_date,
       coalesce(b.net_deposits, 0) AS net_deposits_base, coalesce(t.net_deposits, 0) AS net_deposits_target,
       net_deposits_target - net_deposits_base AS net_deposits_diff, abs(net_deposits_diff) < 0.01::DOUBLE AS net_deposits_reconciled,
       coalesce(b.net_additions, 0) AS net_additions_base, coalesce(t.net_additions, 0) AS net_additions_target,
       net_additions_target - net_additions_base AS net_additions_diff, abs(net_additions_diff) < 0.01::DOUBLE AS net_additions_reconciled,
       coalesce(b.gain, 0) AS gain_base, coalesce(t.gain, 0) AS gain_target,
       gain_target - gain_base AS gain_diff, abs(gain_diff) < 0.01::DOUBLE AS gain_reconciled,
       coalesce(b.fees, 0) AS fees_base, coalesce(t.fees, 0) AS fees_target,
       fees_target - fees_base AS fees_diff, abs(fees_diff) < 0.01::DOUBLE AS fees_reconciled,
       coalesce(b.expenses, 0) AS expenses_base, coalesce(t.expenses, 0) AS expenses_target,
       expenses_target - expenses_base AS expenses_diff, abs(expenses_diff) < 0.01::DOUBLE AS expenses_reconciled,
       coalesce(b.market_value_eop, 0) AS market_value_eop_base, coalesce(t.market_value_eop, 0) AS market_value_eop_target,
       market_value_eop_target - market_value_eop_base AS market_value_eop_diff, abs(market_value_eop_diff) < 0.01::DOUBLE AS market_value_eop_reconciled,
       coalesce(b.total_return, 0) AS total_return_base, coalesce(t.total_return, 0) AS total_return_target,
       total_return_target - total_return_base AS total_return_diff, abs(total_return_diff) < 0.0001::DOUBLE AS total_return_reconciled
FROM (SELECT * FROM entity_nav_rows WHERE environment = 'production') b
FULL JOIN (SELECT * FROM entity_nav_rows WHERE environment = 'staging') t
  ON b.entity_level = t.entity_level AND b.entity_key IS NOT DISTINCT FROM t.entity_key
 AND b.nav_date IS NOT DISTINCT FROM t.nav_date
