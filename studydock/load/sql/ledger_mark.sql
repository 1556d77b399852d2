-- uses: landed_files
SELECT s3_key, records::INTEGER AS studies_upserted,
    TIMESTAMPTZ '2026-07-01 00:00:00+00' AS processed_at,
    if(known, 'updated', 'inserted') AS action
FROM landed_files
WHERE has_json
UNION ALL
SELECT *, 'kept' FROM processed_files ANTI JOIN (FROM landed_files WHERE has_json) USING (s3_key)
