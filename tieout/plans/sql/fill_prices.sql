-- uses: merge_price_quotes
SELECT g.security_id, g.price_date, q.mean_price AS market_price, q.price_date AS quoted_on
FROM (
    SELECT security_id, unnest((SELECT list(DISTINCT price_date) FROM merge_price_quotes)) AS price_date
    FROM (SELECT DISTINCT security_id FROM merge_price_quotes)
) g
ASOF JOIN merge_price_quotes q ON g.security_id = q.security_id AND g.price_date >= q.price_date
