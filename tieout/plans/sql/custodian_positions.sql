-- uses: lots_without_nan
SELECT DISTINCT * REPLACE (if(security_id = 'CASH-ID', 'USD', security_id) AS security_id)
FROM (
    SELECT snapshot_date, position_date, account_code AS account_id, security_id, coalesce(price, 0) AS price,
           coalesce(sum(units::DECIMAL(32, 8)), 0)::VARCHAR::DOUBLE AS units,
           coalesce(sum(mv_local::DECIMAL(32, 8)), 0)::VARCHAR::DOUBLE AS mv
    FROM lots_without_nan
    WHERE position_date IS NOT NULL AND account_code IS NOT NULL AND security_id IS NOT NULL
    GROUP BY ALL
)
