-- uses: lots_without_nan
WITH feed_rows AS (
    SELECT 'custodian_lots' AS feed, snapshot_date, position_date, account_code AS account, security_id AS instrument,
           units, price, mv_local AS mv
    FROM lots_without_nan
    UNION ALL BY NAME
    SELECT 'book_positions' AS feed, * REPLACE (
        if(isnan(scale), NULL, scale) AS scale,
        if(isnan(units), NULL, units) AS units,
        if(isnan(price), NULL, price) AS price,
        if(isnan(mv), NULL, mv) AS mv
    )
    FROM book_positions
), days AS (
    SELECT feed, snapshot_date, count(*) AS row_count,
           count(*) - count(DISTINCT (position_date, account, instrument, scale, units, price, mv, is_dead)) AS repeated_rows,
           count(*) FILTER (position_date IS NULL OR account IS NULL OR instrument IS NULL) AS null_key_rows,
           count(*) FILTER (units IS NULL OR price IS NULL OR mv IS NULL) AS null_measure_rows,
           count(*) FILTER (position_date < snapshot_date) AS stale_rows,
           count(DISTINCT account) AS accounts, list_distinct(list(account)) AS present
    FROM feed_rows
    GROUP BY feed, snapshot_date
)
SELECT * EXCLUDE (present, before), coalesce(len(before) - len(list_intersect(before, present)), 0) AS vanished_accounts
FROM (SELECT *, lag(present) OVER (PARTITION BY feed ORDER BY snapshot_date) AS before FROM days)
