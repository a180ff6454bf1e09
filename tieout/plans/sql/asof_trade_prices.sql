-- uses: merge_price_quotes
SELECT transaction_id, t.security_id, trade_date, mean_price AS market_price, price_date AS quoted_on,
       (trade_date - price_date)::INTEGER AS age_days
FROM book_transactions t
ASOF LEFT JOIN merge_price_quotes q ON t.security_id = q.security_id AND t.trade_date >= q.price_date
