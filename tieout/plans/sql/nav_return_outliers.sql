-- uses: clean_nav_history
SELECT entity_key, nav_date, total_return,
       regr_intercept(total_return, peer) OVER entity AS alpha, regr_slope(total_return, peer) OVER entity AS beta,
       alpha + beta * peer AS expected_return, abs(total_return - expected_return) > 0.10::DOUBLE AS is_outlier
FROM (
    SELECT *, median(total_return) OVER (PARTITION BY nav_date) AS peer
    FROM clean_nav_history
    WHERE environment = 'production' AND entity_level = 'accounts' AND total_return IS NOT NULL
)
WINDOW entity AS (PARTITION BY entity_key)
QUALIFY count(*) OVER entity >= 6 AND count(DISTINCT peer) OVER entity >= 2
