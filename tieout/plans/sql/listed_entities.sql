-- uses: list_entities
SELECT DISTINCT entity_level, entity_key, entity_id FROM list_entities WHERE entity_key IS NOT NULL AND entity_id IS NOT NULL
