-- uses: data_lines
WITH pending AS (FROM data_lines ANTI JOIN processed_files USING (s3_key))
SELECT s3_key, line_no, if(kind = 'malformed', 'malformed_json', 'missing_key') AS warning
FROM pending
WHERE kind IN ('malformed', 'keyless')
UNION ALL
SELECT s3_key, 0, 'empty_file'
FROM pending
GROUP BY s3_key
HAVING bool_and(kind IN ('blank', 'malformed'))
