-- uses: listed_entities
WITH allowed AS (
    SELECT entity_level, entity_key FROM nav_history WHERE environment = 'production' AND entity_key IS NOT NULL
)
SELECT *
FROM listed_entities e
WHERE (entity_level NOT IN (SELECT entity_level FROM allowed)
       OR EXISTS (SELECT 1 FROM allowed a WHERE a.entity_level = e.entity_level AND a.entity_key = e.entity_key))
  AND NOT EXISTS (
      SELECT 1 FROM nav_history n
      WHERE environment = 'staging' AND n.entity_level = e.entity_level AND file_name = e.entity_key || '.csv'
  )
