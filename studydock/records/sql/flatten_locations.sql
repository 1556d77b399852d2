-- uses: record_sites, latest_records
SELECT * EXCLUDE (s3_key, line_no)
FROM record_sites SEMI JOIN latest_records USING (s3_key, line_no)
