-- uses: listed_entities, parsed_reports
WITH used AS (
    SELECT *, row_number() OVER in_order AS try_no
    FROM service_replies
    WHERE endpoint = 'nav-history'
    WINDOW in_order AS (PARTITION BY entity_level, entity_id ORDER BY reply_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY try_no <= 101 AND count(*) FILTER (http_status <> 202) OVER in_order = 0
)
SELECT entity_level, entity_key, entity_id, coalesce(try_no, 0)::INTEGER AS tries, reply_id, http_status,
       CASE WHEN reply_id IS NULL THEN 'no_reply' WHEN http_status = 202 THEN 'not_ready' WHEN http_status <> 200 THEN 'failed'
            WHEN coalesce(trim(response_json, ' '), '') IN ('', '{}') THEN 'empty'
            WHEN reply_id IN (SELECT reply_id FROM parsed_reports) THEN 'ok' ELSE 'unreadable' END AS outcome
FROM listed_entities
LEFT JOIN (SELECT * FROM used QUALIFY try_no = max(try_no) OVER (PARTITION BY entity_level, entity_id)) USING (entity_level, entity_id)
