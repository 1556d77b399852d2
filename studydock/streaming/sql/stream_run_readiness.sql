-- uses: landed_manifests
WITH arrivals AS (
    SELECT s3_key, max(landed_at) AS landed_at FROM landing_lines GROUP BY s3_key
)
SELECT m.s3_key AS manifest_key, len(m.files) AS files_listed,
    len(m.files) - count(a.s3_key) AS files_waiting,
    CASE WHEN files_waiting = 0 THEN greatest(m.landed_at, max(a.landed_at)) END AS ready_at
FROM landed_manifests m LEFT JOIN arrivals a ON list_contains(m.files, a.s3_key)
WHERE m.readable AND ends_with(m.s3_key, '/manifest.json')
GROUP BY m.s3_key, m.files, m.landed_at
