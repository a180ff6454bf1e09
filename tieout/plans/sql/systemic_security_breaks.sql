-- uses: holding_days
SELECT snapshot_date, security_id, count(*) AS holders, count(*) FILTER (broken) AS broken_holders,
       count(*) FILTER (units_broken) AS unit_holders, count(*) FILTER (price_broken) AS price_holders
FROM holding_days
GROUP BY ALL
HAVING holders >= 3 AND 5 * broken_holders >= 4 * holders
