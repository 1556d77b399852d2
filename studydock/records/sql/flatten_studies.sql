-- uses: record_studies, latest_records
SELECT * EXCLUDE (s3_key, line_no)
FROM record_studies SEMI JOIN latest_records USING (s3_key, line_no)
