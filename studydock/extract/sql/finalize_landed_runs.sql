-- uses: data_lines, landed_manifests
WITH files AS (
    SELECT regexp_extract(s3_key, '^registry/raw/([^/]+)/', 1) AS run_id, s3_key, lines
    FROM (SELECT DISTINCT s3_key FROM landing_lines)
    LEFT JOIN (SELECT s3_key, count(*) FILTER (kind != 'blank') AS lines FROM data_lines GROUP BY ALL)
        USING (s3_key)
), runs AS (
    SELECT run_id, coalesce(list(s3_key ORDER BY s3_key) FILTER (lines IS NOT NULL), []) AS files,
        sum(lines)::BIGINT AS total, total IS NOT NULL AS completed,
        if(completed, 'registry/raw/' || run_id || '/manifest.json', NULL) AS manifest_key
    FROM files
    WHERE run_id != ''
    GROUP BY run_id
)
SELECT run_id, if(completed, 'completed', 'failed') AS status, runs.files,
    total AS total_records_fetched, manifest_key,
    if(json_type(doc, '$.query_filter') = 'VARCHAR', doc ->> 'query_filter', NULL) AS query_filter,
    if(completed, 'archive.registry.example', NULL) AS s3_bucket,
    if(completed, 'https://mirror.registry.example/studies', NULL) AS api_base_url
FROM runs LEFT JOIN landed_manifests ON s3_key = manifest_key
