-- uses: landed_files
SELECT s3_key, if(known OR NOT has_json, 'skipped', 'ok') AS status,
    CASE WHEN known THEN 'Already processed' WHEN NOT has_json THEN 'Empty file' END AS reason,
    CASE WHEN status = 'ok' THEN records::INTEGER END AS studies_upserted
FROM landed_files
