-- uses: value_transfers, account_households
SELECT household_id, month_start, count(*) AS transfers, count(*) - count(cad) AS unvalued,
       coalesce(sum(cad) FILTER (cad > 0), 0)::VARCHAR::DOUBLE AS inflow_cad,
       coalesce(sum(cad) FILTER (cad < 0), 0)::VARCHAR::DOUBLE AS outflow_cad,
       coalesce(sum(cad), 0)::VARCHAR::DOUBLE AS net_cad,
       coalesce(sum(sum(cad)) OVER (PARTITION BY household_id ORDER BY month_start), 0)::VARCHAR::DOUBLE AS cumulative_cad
FROM (
    SELECT household_id, date_trunc('month', trade_date)::DATE AS month_start, value_cad::DECIMAL(32, 4) AS cad
    FROM value_transfers LEFT JOIN account_households ON account_id = custodian_account_id
    WHERE trade_date IS NOT NULL
)
GROUP BY household_id, month_start
