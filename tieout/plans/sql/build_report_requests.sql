-- uses: list_entities
SELECT DISTINCT entity_level, entity_id,
       '{"options":{"time_series":"monthly","single_result":true,'
       || '"date_range":{"value":"since_inception","label":"Since Inception"}},"control":{"selected_entities":{'
       || if(entity_level = 'accounts', '"accounts_or_positions":[[' || to_json(entity_id) || ']]',
             to_json(entity_level) || ':[' || to_json(entity_id) || ']')
       || '}},"settings":{"currency":"CAD","date":{"date":"2025-03-28","value":"specificDate"}},'
       || '"groups":{"selected":[]},"metrics":{"selected":[]}}' AS request_json
FROM list_entities
WHERE entity_id IS NOT NULL
