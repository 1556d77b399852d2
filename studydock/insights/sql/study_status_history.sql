-- uses: data_lines
WITH numbered AS (
    SELECT nct_id, s3_key, overall_status,
        row_number() OVER (PARTITION BY nct_id ORDER BY s3_key, line_no) AS place,
        row_number() OVER (PARTITION BY nct_id, overall_status ORDER BY s3_key, line_no) AS repeat
    FROM data_lines
    WHERE kind = 'record'
)
SELECT nct_id, (row_number() OVER in_study)::INTEGER AS spell, overall_status,
    min(s3_key) AS from_key, lead(min(s3_key)) OVER in_study AS to_key, count(*) AS records
FROM numbered
GROUP BY nct_id, overall_status, place - repeat
WINDOW in_study AS (PARTITION BY nct_id ORDER BY min(place))
