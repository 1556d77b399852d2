-- uses: child_tables, landed_files, latest_records, record_children
SELECT table_name, count(nct_id) AS row_count
FROM child_tables
LEFT JOIN (FROM record_children SEMI JOIN latest_records USING (s3_key, line_no)) USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'studies', count(*) FROM latest_records
UNION ALL SELECT 'processed_files', count(*) FROM landed_files WHERE has_json
