-- uses: compare_environments
SELECT *
FROM compare_environments
WHERE greatest(net_deposits_diff, net_additions_diff, gain_diff, fees_diff, expenses_diff, market_value_eop_diff, total_return_diff) > 1
