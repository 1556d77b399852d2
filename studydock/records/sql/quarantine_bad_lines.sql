-- uses: data_lines
SELECT s3_key, line_no, if(kind = 'malformed', 'malformed_json', 'missing_key') AS reason, line
FROM data_lines
WHERE kind IN ('malformed', 'keyless')
