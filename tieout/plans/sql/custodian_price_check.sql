-- uses: merge_price_quotes
WITH usual AS (
    SELECT snapshot_date, security_id, price AS custodian_price
    FROM custodian_lots
    WHERE security_id <> 'CASH-ID' AND NOT isnan(price)
    GROUP BY snapshot_date, security_id, price
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, security_id ORDER BY count(*) DESC, price) = 1
)
SELECT u.*, mean_price AS book_price, price_date AS quoted_on,
       CASE WHEN price_date IS NULL THEN 'no_quote'
            WHEN price_date < snapshot_date THEN 'stale'
            WHEN round_even(abs(mean_price - custodian_price) * 100, 0) >= 1 THEN 'differs'
            ELSE 'ok' END AS status
FROM usual u
ASOF LEFT JOIN merge_price_quotes q ON u.security_id = q.security_id AND u.snapshot_date >= q.price_date
