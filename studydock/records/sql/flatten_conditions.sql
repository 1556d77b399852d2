-- uses: record_entries, latest_records
SELECT DISTINCT nct_id, label AS condition_name
FROM record_entries SEMI JOIN latest_records USING (s3_key, line_no)
WHERE list = 'conditions' AND label IS NOT NULL
