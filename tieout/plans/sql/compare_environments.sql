-- uses: skipped_nav_files
WITH used AS (
    SELECT * FROM entity_nav_rows ANTI JOIN skipped_nav_files USING (entity_level, file_name)
    WHERE nav_date IS DISTINCT FROM DATE '2020-12-31'
)
SELECT coalesce(b.entity_level, t.entity_level) AS entity_level, coalesce(b.entity_key, t.entity_key) AS entity_key,
       coalesce(b.nav_date, t.nav_date) AS nav_date,
       coalesce(b.net_deposits, 0) AS net_deposits_base, coalesce(t.net_deposits, 0) AS net_deposits_target,
       round_even(abs(net_deposits_base - net_deposits_target) * 10000, 0) / 10000 AS net_deposits_diff,
       coalesce(b.net_additions, 0) AS net_additions_base, coalesce(t.net_additions, 0) AS net_additions_target,
       round_even(abs(net_additions_base - net_additions_target) * 10000, 0) / 10000 AS net_additions_diff,
       coalesce(b.gain, 0) AS gain_base, coalesce(t.gain, 0) AS gain_target,
       round_even(abs(gain_base - gain_target) * 10000, 0) / 10000 AS gain_diff,
       coalesce(b.fees, 0) AS fees_base, coalesce(t.fees, 0) AS fees_target,
       round_even(abs(fees_base - fees_target) * 10000, 0) / 10000 AS fees_diff,
       coalesce(b.expenses, 0) AS expenses_base, coalesce(t.expenses, 0) AS expenses_target,
       round_even(abs(expenses_base - expenses_target) * 10000, 0) / 10000 AS expenses_diff,
       coalesce(b.market_value_eop, 0) AS market_value_eop_base, coalesce(t.market_value_eop, 0) AS market_value_eop_target,
       round_even(abs(market_value_eop_base - market_value_eop_target) * 10000, 0) / 10000 AS market_value_eop_diff,
       coalesce(b.total_return, 0) AS total_return_base, coalesce(t.total_return, 0) AS total_return_target,
       round_even(abs(total_return_base - total_return_target) * 10000, 0) / 10000 AS total_return_diff
FROM (SELECT * FROM used WHERE environment = 'production') b
FULL JOIN (SELECT * FROM used WHERE environment = 'staging') t
  ON b.entity_level = t.entity_level AND b.entity_key IS NOT DISTINCT FROM t.entity_key
 AND b.nav_date IS NOT DISTINCT FROM t.nav_date AND b.file_name = t.file_name
