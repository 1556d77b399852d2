-- uses: landed_files, record_studies, record_sites
SELECT nct_id, s3_key, line_no,
    if(nct_id IN (SELECT nct_id FROM studies), 'updated', 'inserted') AS action,
    overall_status, enrollment_count,
    (SELECT count(*) FROM record_sites s WHERE s.s3_key = r.s3_key AND s.line_no = r.line_no)
        AS locations
FROM record_studies r
WHERE s3_key = (SELECT min(s3_key) FROM landed_files WHERE NOT known)
QUALIFY line_no = max(line_no) OVER (PARTITION BY nct_id)
