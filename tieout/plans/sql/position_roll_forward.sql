-- uses: lots_without_nan, custodian_days, upsert_custodian_transactions
WITH entries AS (
    SELECT d.snapshot_date, account_code, security_id, units AS opening
    FROM lots_without_nan l JOIN custodian_days d ON l.snapshot_date = d.previous_day
    UNION ALL BY NAME
    SELECT snapshot_date, account_code, security_id, units AS closing
    FROM lots_without_nan JOIN custodian_days USING (snapshot_date)
    WHERE previous_day IS NOT NULL
    UNION ALL BY NAME
    SELECT snapshot_date, account_code, security_id1 AS security_id, quantity AS traded
    FROM upsert_custodian_transactions JOIN custodian_days ON trade_date > previous_day AND trade_date <= snapshot_date
), totals AS (
    SELECT snapshot_date, account_code, security_id,
           coalesce(sum(opening::DECIMAL(32, 8)), 0) AS opened,
           coalesce(sum(traded::DECIMAL(32, 8)), 0) AS moved,
           coalesce(sum(closing::DECIMAL(32, 8)), 0) AS closed
    FROM entries
    WHERE account_code IS NOT NULL AND security_id IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_date, account_code, security_id, opened::VARCHAR::DOUBLE AS opening_units,
       moved::VARCHAR::DOUBLE AS traded_units, closed::VARCHAR::DOUBLE AS closing_units,
       (closed - opened - moved)::VARCHAR::DOUBLE AS unexplained_units
FROM totals
WHERE abs(closed - opened - moved) >= 0.10
