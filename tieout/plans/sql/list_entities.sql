WITH pages AS (
    SELECT entity_level, (request ->> 'offset')::BIGINT AS page_offset, arg_min(json_extract(page, '$.results[*]'), reply_id) AS entries
    FROM (
        SELECT *, if(json_valid(response_json), response_json, NULL)::JSON AS page,
               if(json_valid(request_json), request_json, NULL)::JSON AS request
        FROM service_replies
        WHERE endpoint = 'entities' AND http_status = 200
    )
    WHERE json_type(page, '$.results') = 'ARRAY' AND json_type(request, '$.offset') IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL
)
SELECT entity_level, page_offset, page_place, entry ->> 'firm_provided_key' AS entity_key, entry ->> 'entity_id' AS entity_id
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INTEGER AS page_place FROM pages)
