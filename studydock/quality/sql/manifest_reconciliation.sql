-- uses: landed_manifests, data_lines
WITH folders AS (
    SELECT regexp_replace(s3_key, '[^/]*$', '') AS folder,
        coalesce(list(DISTINCT s3_key) FILTER (kind IS NOT NULL), []) AS landed,
        count(*) FILTER (kind != 'blank') AS lines_landed
    FROM (SELECT DISTINCT s3_key FROM landing_lines) LEFT JOIN data_lines USING (s3_key)
    GROUP BY folder
)
SELECT folder,
    CASE WHEN readable THEN 'read' WHEN NOT readable THEN 'unreadable' ELSE 'missing' END
        AS manifest,
    len(landed) AS files_landed, lines_landed,
    CASE WHEN json_type(doc, '$.total_records_fetched') LIKE '%BIGINT'
        THEN (doc ->> 'total_records_fetched')::BIGINT END AS records_claimed,
    CASE WHEN readable THEN len(files) - len(list_intersect(files, landed)) END AS files_missing,
    CASE WHEN readable THEN len(landed) - len(list_intersect(files, landed)) END AS files_unlisted,
    (files_missing + files_unlisted = 0 AND records_claimed = lines_landed) IS TRUE AS complete
FROM folders LEFT JOIN landed_manifests ON s3_key = folder || 'manifest.json'
