-- Every call to the service, with its body as `answer` if the call succeeded.
SELECT * EXCLUDE (body),
    CASE WHEN http_status = 200 AND json_valid(body)
        THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS answer
FROM api_pages
