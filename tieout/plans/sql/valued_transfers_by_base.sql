-- Every transfer, valued once with USD-based and once with CAD-based rates.
-- uses: book_transactions_without_nan, fill_fx_daily, fill_prices
WITH routed AS (
    SELECT *, unnest(['USD', 'CAD']) AS base,
           CASE WHEN contains(transaction_type, 'security') THEN if(market_value IS NULL, 'market', 'stated')
                ELSE if(trade_fx_rate IS NULL, 'table_rate', 'own_rate') END AS route
    FROM book_transactions_without_nan
    WHERE is_cancelled = 'f'
      AND regexp_full_match(transaction_type, 'deposit|withdrawal|(internal-)?transfer-(cash|security)-(in|out)')
), known AS (
    SELECT t.*, i.instrument_name AS security_name, i.currency AS security_currency,
           if(isnan(i.uom), NULL, i.uom) AS multiplier,
           p.market_price, own.rate AS day_rate, coalesce(own.rate, 1) AS r, other.rate AS x,
           CASE route WHEN 'market' THEN quantity * multiplier * p.market_price
                      WHEN 'stated' THEN market_value ELSE amount END AS v,
           if(transaction_type = 'withdrawal' OR transaction_type LIKE '%-out', -1, 1) AS sign
    FROM routed t
    LEFT JOIN (SELECT DISTINCT * FROM instruments) i ON t.security_id = i.instrument_id
    LEFT JOIN fill_prices p ON t.security_id = p.security_id AND t.trade_date = p.price_date
    LEFT JOIN fill_fx_daily own
      ON own.base_currency = base AND own.rate_date = trade_date AND own.foreign_currency = transaction_currency
    LEFT JOIN fill_fx_daily other
      ON other.base_currency = base AND other.rate_date = trade_date AND other.foreign_currency = if(base = 'USD', 'CAD', 'USD')
    WHERE (route = 'market' AND (quantity = 0 OR contains(t.security_id, '-legacy'))) IS NOT TRUE
), converted AS (
    SELECT *,
           CASE route
               WHEN 'own_rate' THEN CASE transaction_currency WHEN 'CAD' THEN v WHEN 'USD' THEN v * trade_fx_rate END
               WHEN 'market' THEN CASE security_currency WHEN 'CAD' THEN v WHEN 'USD' THEN if(base = 'USD', v * x, v / nullif(x, 0)) END
               ELSE if(base = 'USD', v / nullif(r, 0) * x, v / nullif(r, 0)) END AS cad,
           CASE route
               WHEN 'own_rate' THEN CASE transaction_currency WHEN 'USD' THEN v WHEN 'CAD' THEN v / nullif(trade_fx_rate, 0) END
               WHEN 'market' THEN CASE security_currency WHEN 'USD' THEN v WHEN 'CAD' THEN if(base = 'CAD', v * x, v / nullif(x, 0)) END
               ELSE if(base = 'CAD', v / nullif(r, 0) * x, v / nullif(r, 0)) END AS usd,
           if(route = 'market', CASE transaction_currency WHEN 'CAD' THEN cad WHEN 'USD' THEN usd END, v) AS trade
    FROM known
)
SELECT base, day_rate, transaction_id, load_date, load_file, origin_id, custodian_account_id, trade_date, security_id,
       transaction_type, transaction_currency, is_cancelled, amount, quantity,
       if(route = 'table_rate', r, trade_fx_rate) AS trade_fx_rate, market_value, transfer_ref, remark,
       security_name, security_currency, if(route = 'own_rate', NULL, x) AS cross_rate,
       if(route IN ('stated', 'market'), multiplier, NULL) AS uom, market_price, route,
       round_even(sign * trade * 10000, 0) / 10000 + 0 AS value_trade,
       round_even(sign * cad * 10000, 0) / 10000 + 0 AS value_cad,
       round_even(sign * usd * 10000, 0) / 10000 + 0 AS value_usd
FROM converted
