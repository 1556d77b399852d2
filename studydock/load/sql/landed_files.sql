-- uses: scan_landing_files
-- Each data file with its run, its counts and whether the ledger knows it.
SELECT s3_key, records, records + keyless > 0 AS has_json,
    CASE WHEN s3_key LIKE '%/%/%' THEN split_part(s3_key, '/', -2) END AS run_id,
    s3_key IN (SELECT s3_key FROM processed_files) AS known
FROM scan_landing_files
