-- Each call once, with its method, the JSON body of a POST, and the report's name.
SELECT DISTINCT request_id, received_at, upper(coalesce(http_method, 'GET')) AS method,
    CASE WHEN method != 'POST' THEN NULL
        WHEN coalesce(body, '') = '' THEN '{}'::JSON
        WHEN json_valid(body) THEN body::JSON END AS doc,
    nullif(CASE WHEN method != 'POST' THEN query_param
        WHEN json_type(doc, '$.query') = 'VARCHAR' THEN doc ->> 'query' END, '') AS name,
    (json_type(doc, '$.filters.year') = 'VARCHAR'
        AND NOT regexp_full_match(doc ->> '$.filters.year', '\d*')) IS TRUE AS bad_year
FROM query_requests
