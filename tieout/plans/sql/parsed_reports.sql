SELECT *
FROM (
    SELECT *, if(json_valid(response_json), response_json, NULL)::JSON AS report,
           if(json_valid(request_json), request_json, NULL)::JSON AS request
    FROM service_replies
    WHERE http_status = 200
)
WHERE json_type(report, '$.categories') = 'ARRAY' AND json_type(report, '$.items') = 'ARRAY'
