-- uses: record_entries, latest_records
SELECT DISTINCT nct_id, label AS phase
FROM record_entries SEMI JOIN latest_records USING (s3_key, line_no)
WHERE list = 'phases' AND label IS NOT NULL
