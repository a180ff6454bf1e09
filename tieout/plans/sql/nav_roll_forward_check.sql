-- uses: clean_nav_history
SELECT environment, entity_level, entity_key, nav_date, opening_value, closing_value, gap::VARCHAR::DOUBLE AS residual
FROM (
    SELECT *, lag(market_value_eop) OVER by_date AS opening_value, market_value_eop AS closing_value,
           date_diff('month', lag(nav_date) OVER by_date, nav_date) AS months_apart,
           closing_value::DECIMAL(32, 4) - opening_value::DECIMAL(32, 4) - net_additions::DECIMAL(32, 4) - gain::DECIMAL(32, 4) AS gap
    FROM clean_nav_history
    WINDOW by_date AS (PARTITION BY environment, entity_level, entity_key ORDER BY nav_date)
)
WHERE months_apart = 1 AND abs(gap) > 1
