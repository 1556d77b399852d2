-- Each manifest file, put together from its lines.
WITH texts AS (
    SELECT s3_key, string_agg(line, chr(10) ORDER BY line_no) AS text, max(landed_at) AS landed_at
    FROM (SELECT DISTINCT * FROM landing_lines WHERE split_part(s3_key, '/', -1) = 'manifest.json')
    GROUP BY s3_key
)
SELECT s3_key, landed_at, CASE WHEN json_valid(text) THEN text::JSON END AS doc,
    coalesce(json_type(doc) = 'OBJECT', false) AS readable,
    list_distinct(doc ->> '$.files[*]') AS files
FROM texts
