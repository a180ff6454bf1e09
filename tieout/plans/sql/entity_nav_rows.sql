-- The rows of the entities' own NAV files, with NaN as null.
SELECT * REPLACE (
    if(isnan(net_deposits), NULL, net_deposits) AS net_deposits,
    if(isnan(net_additions), NULL, net_additions) AS net_additions,
    if(isnan(gain), NULL, gain) AS gain,
    if(isnan(fees), NULL, fees) AS fees,
    if(isnan(expenses), NULL, expenses) AS expenses,
    if(isnan(market_value_eop), NULL, market_value_eop) AS market_value_eop,
    if(isnan(total_return), NULL, total_return) AS total_return
)
FROM nav_history
WHERE NOT contains(file_name, 'concatenated')
