-- uses: data_lines
SELECT label, count(*) AS value
FROM (
    SELECT overall_status AS label
    FROM data_lines
    WHERE kind = 'record'
    QUALIFY row_number() OVER (
        PARTITION BY nct_id ORDER BY landed_at DESC, s3_key DESC, line_no DESC) = 1
)
GROUP BY label
