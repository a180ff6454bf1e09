-- uses: entity_nav_rows
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (file_name, file_header) FROM entity_nav_rows)
WHERE entity_key IS NOT NULL AND nav_date IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY environment, entity_level, entity_key, nav_date) = 1
