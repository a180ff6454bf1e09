SELECT * REPLACE (
    if(isnan(amount), NULL, amount) AS amount,
    if(isnan(quantity), NULL, quantity) AS quantity,
    if(isnan(trade_fx_rate), NULL, trade_fx_rate) AS trade_fx_rate,
    if(isnan(market_value), NULL, market_value) AS market_value
)
FROM book_transactions
