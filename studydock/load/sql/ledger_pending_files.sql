SELECT s3_key,
    CASE WHEN s3_key LIKE '%/%/%' THEN split_part(s3_key, '/', -2) END AS run_id,
    try_cast(regexp_extract(s3_key, '(^|/)page_(\d{1,9})\.ndjson$', 2) AS INTEGER) AS page_num,
    count(DISTINCT line_no) AS lines, max(landed_at) AS landed_at,
    row_number() OVER (ORDER BY s3_key) AS load_order
FROM landing_lines ANTI JOIN processed_files USING (s3_key)
WHERE ends_with(s3_key, '.ndjson')
GROUP BY s3_key
