-- uses: value_transfers
SELECT transfer_ref,
       count(*) FILTER (transaction_type LIKE '%-out') AS out_legs,
       count(*) FILTER (transaction_type LIKE '%-in') AS in_legs,
       coalesce(sum(value_usd::DECIMAL(32, 4)), 0)::VARCHAR::DOUBLE AS net_usd,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       CASE WHEN out_legs = 0 OR in_legs = 0 THEN 'missing_leg' WHEN out_legs > 1 OR in_legs > 1 THEN 'extra_leg'
            WHEN count(value_usd) < count(*) THEN 'unvalued' WHEN abs(net_usd) > 1 THEN 'unbalanced' END AS problem
FROM value_transfers
WHERE transfer_ref IS NOT NULL AND transaction_type LIKE 'internal-%'
GROUP BY transfer_ref
HAVING problem IS NOT NULL
