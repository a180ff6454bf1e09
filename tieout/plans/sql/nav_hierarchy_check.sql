-- uses: clean_nav_history, build_hierarchy
WITH members AS (
    SELECT 'clients' AS entity_level, client_id AS entity_key, account_id FROM build_hierarchy
    UNION
    SELECT 'households', household_id, account_id FROM build_hierarchy
), summed AS (
    SELECT o.environment, o.entity_level, o.entity_key, o.nav_date, o.market_value_eop AS reported_value,
           coalesce(sum(a.market_value_eop::DECIMAL(32, 4)), 0) AS total, count(a.market_value_eop) AS accounts_found
    FROM clean_nav_history o
    LEFT JOIN members m ON m.entity_level = o.entity_level AND m.entity_key = o.entity_key
    LEFT JOIN clean_nav_history a
      ON a.entity_level = 'accounts' AND a.entity_key = m.account_id AND a.environment = o.environment AND a.nav_date = o.nav_date
    WHERE o.entity_level IN ('clients', 'households') AND o.market_value_eop IS NOT NULL
    GROUP BY ALL
)
SELECT environment, entity_level, entity_key, nav_date, reported_value, total::VARCHAR::DOUBLE AS accounts_value,
       accounts_found, (reported_value::DECIMAL(32, 4) - total)::VARCHAR::DOUBLE AS difference, abs(difference) > 1 AS is_break
FROM summed
