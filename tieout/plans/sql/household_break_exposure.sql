-- uses: broken_holdings, account_households
WITH rates AS (
    SELECT foreign_currency AS currency, arg_max(close_rate, rate_date) AS rate
    FROM fx_rates
    WHERE base_currency = 'USD' AND foreign_currency <> 'USD' AND close_rate > 0 AND NOT isnan(close_rate)
      AND rate_date <= (SELECT max(snapshot_date) FROM custodian_lots)
    GROUP BY ALL
    UNION ALL
    SELECT 'USD', 1
)
SELECT household_id, count(*) AS breaks, count(DISTINCT account_id) AS accounts,
       count(*) - count(rate) AS unconverted, coalesce(sum(mv_diff / rate), 0) AS exposure_usd
FROM broken_holdings
LEFT JOIN (SELECT DISTINCT instrument_id AS security_id, currency FROM instruments) USING (security_id)
LEFT JOIN rates USING (currency)
LEFT JOIN account_households USING (account_id)
GROUP BY ALL
