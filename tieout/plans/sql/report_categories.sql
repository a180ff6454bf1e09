-- The visible categories of all reports, with the id of their top-level ancestor.
-- uses: parsed_reports
WITH RECURSIVE tree AS (
    SELECT reply_id, report AS category, []::BIGINT[] AS path, NULL::VARCHAR AS parent_id, NULL::VARCHAR AS top_id
    FROM parsed_reports
    UNION ALL
    SELECT reply_id, child, path || [place], if(len(path) = 0, NULL, category ->> 'id'), if(len(path) = 0, child ->> 'id', top_id)
    FROM (
        SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS place
        FROM (SELECT *, json_extract(category, '$.categories[*]') AS children FROM tree)
    )
    WHERE json_extract(child, '$.options.hidden')::VARCHAR IS DISTINCT FROM 'true'
)
SELECT reply_id, (row_number() OVER (PARTITION BY reply_id ORDER BY path))::INTEGER AS column_no, len(path)::INTEGER AS depth,
       category ->> 'id' AS category_id, category ->> 'name' AS category_name, category ->> 'value_type' AS value_type,
       parent_id, top_id
FROM tree
WHERE len(path) > 0
