-- uses: taken_pages
SELECT run_id, page_num, s3_key, records,
    (sum(records) OVER (PARTITION BY run_id ORDER BY page_num))::BIGINT AS total_records, done
FROM taken_pages
