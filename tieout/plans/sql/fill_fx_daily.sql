WITH days AS (
    SELECT base_currency, unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM fx_rates
    GROUP BY base_currency
), grid AS (
    SELECT * FROM days JOIN (SELECT DISTINCT base_currency, foreign_currency FROM fx_rates) USING (base_currency)
)
SELECT g.base_currency, g.foreign_currency, g.rate_date, q.close_rate AS rate, q.rate_date AS quoted_on
FROM grid g
ASOF LEFT JOIN (SELECT * FROM fx_rates WHERE NOT isnan(close_rate)) q
  ON g.base_currency = q.base_currency AND g.foreign_currency = q.foreign_currency AND g.rate_date >= q.rate_date
