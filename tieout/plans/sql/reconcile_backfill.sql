-- uses: custodian_positions
WITH book AS (
    SELECT DISTINCT *
    FROM (
        SELECT snapshot_date, position_date, account AS account_id, instrument AS security_id,
               if(isnan(scale), NULL, scale) AS scale, if(isnan(units), NULL, units) AS units,
               if(isnan(price), NULL, price) AS price, if(isnan(mv), NULL, mv) AS mv
        FROM (SELECT * REPLACE (if(instrument = 'USD', units, mv) AS mv) FROM book_positions)
        WHERE is_dead = 'f' AND contains(account, '_') IS NOT TRUE
          AND snapshot_date IN (SELECT snapshot_date FROM custodian_lots)
    )
    WHERE units IS NOT NULL OR mv IS NOT NULL
), master AS (
    SELECT DISTINCT *
    FROM custodian_securities
    WHERE coalesce(security_id, security_name, symbol, security_type_code) IS NOT NULL
), paired AS (
    SELECT snapshot_date, position_date, account_id, security_id,
           coalesce(b.units, 0) AS b_units, coalesce(b.mv, 0) AS mv_book, coalesce(b.price, 0) AS b_price,
           coalesce(c.units, 0) AS c_units, coalesce(c.mv, 0) AS mv_custodian, coalesce(c.price, 0) AS c_price
    FROM book b FULL JOIN custodian_positions c USING (snapshot_date, position_date, account_id, security_id)
), described AS (
    SELECT p.*,
           if(p.security_id = 'USD', 'US Dollar', m.security_name) AS security_name,
           if(p.security_id = 'USD', 'cash', m.symbol) AS symbol,
           if(p.security_id = 'USD', 'ca', m.security_type_code) AS security_type,
           CASE WHEN security_type = 'ca' THEN 'Cashlike'
                WHEN security_type IN ('pe', 'rp') THEN 'True PE'
                WHEN security_type IN ('en', 'hf', 'hp', 'lp', 'oa', 'pl', 'pp', 'zp') THEN 'Non Marketable'
                ELSE 'Marketable' END AS category,
           category IN ('Cashlike', 'Marketable') AS has_units
    FROM paired p
    LEFT JOIN master m ON p.snapshot_date = m.snapshot_date AND p.security_id IS NOT DISTINCT FROM m.security_id
)
SELECT snapshot_date, position_date, account_id, security_id, security_name, symbol, security_type, category,
       if(has_units, b_units, NULL) AS units_book,
       if(has_units, c_units, NULL) AS units_custodian,
       round_even(abs(units_book - units_custodian) * 100, 0) / 100 AS units_diff,
       coalesce(units_diff < 0.10::DOUBLE, true) AS units_reconciled,
       mv_book,
       mv_custodian,
       round_even(abs(mv_book - mv_custodian) * 100, 0) / 100 AS mv_diff,
       mv_diff < 10 AS mv_reconciled,
       if(has_units, b_price, NULL) AS price_book,
       if(has_units, c_price, NULL) AS price_custodian,
       round_even(abs(price_book - price_custodian) * 100, 0) / 100 AS price_diff,
       coalesce(price_diff < 0.01::DOUBLE, true) AS price_reconciled
FROM described
WHERE units_book <> 0 OR units_custodian <> 0 OR mv_book <> 0 OR mv_custodian <> 0
