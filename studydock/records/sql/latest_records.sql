-- uses: data_lines
-- The place of each study's last record in all files.
SELECT nct_id, s3_key, line_no
FROM data_lines
WHERE kind = 'record'
QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY s3_key DESC, line_no DESC) = 1
