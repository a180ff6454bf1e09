-- uses: merge_price_quotes
SELECT security_id, price_date, mean_price AS market_price,
       lag(mean_price) OVER by_day AS previous_price, lead(mean_price) OVER by_day AS next_price
FROM merge_price_quotes
WINDOW by_day AS (PARTITION BY security_id ORDER BY price_date)
QUALIFY previous_price > 0 AND next_price > 0
    AND (market_price >= 5 * previous_price AND market_price >= 5 * next_price
         OR 5 * market_price <= previous_price AND 5 * market_price <= next_price)
