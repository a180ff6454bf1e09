-- uses: clean_nav_history
SELECT entity_level, entity_key, nav_date, (count(*) OVER so_far)::INTEGER AS months,
       product(1 + b.total_return) OVER so_far AS growth_base, product(1 + t.total_return) OVER so_far AS growth_target,
       min(if(abs(t.total_return - b.total_return) >= 0.0001::DOUBLE, nav_date, NULL)) OVER so_far AS diverged_on
FROM clean_nav_history b JOIN clean_nav_history t USING (entity_level, entity_key, nav_date)
WHERE b.environment = 'production' AND t.environment = 'staging' AND b.total_return IS NOT NULL AND t.total_return IS NOT NULL
WINDOW so_far AS (PARTITION BY entity_level, entity_key ORDER BY nav_date)
