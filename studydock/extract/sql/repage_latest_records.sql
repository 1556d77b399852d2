-- uses: latest_records
SELECT nct_id, (before // 1000 + 1)::INTEGER AS page_num, (before % 1000 + 1)::INTEGER AS line_no,
    s3_key AS source_key
FROM (SELECT nct_id, s3_key, row_number() OVER (ORDER BY nct_id) - 1 AS before FROM latest_records)
