-- uses: valued_transfers_by_base
WITH judged AS (
    SELECT *, list_distinct([
        if(route IN ('table_rate', 'stated') AND transaction_currency IS DISTINCT FROM 'USD' AND day_rate IS NULL, 'fx_defaulted', NULL),
        if(route <> 'own_rate' AND cross_rate IS NULL, 'no_cross_rate', NULL),
        if(route = 'market' AND market_price IS NULL, 'no_price', NULL),
        if(route = 'market' AND (security_currency IS NULL OR uom IS NULL), 'no_instrument', NULL),
        if(route = 'own_rate' AND coalesce(transaction_currency, '') NOT IN ('CAD', 'USD')
           OR route = 'market' AND security_currency NOT IN ('CAD', 'USD'), 'unsupported_currency', NULL)
    ]) AS reasons
    FROM valued_transfers_by_base
    WHERE base = 'USD'
)
SELECT transaction_id, unnest(if(len(reasons) = 0 AND (value_cad IS NULL OR value_usd IS NULL), ['other'], reasons)) AS reason,
       route, trade_date
FROM judged
