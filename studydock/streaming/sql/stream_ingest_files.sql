-- uses: record_studies, record_sites
WITH winners AS (
    SELECT nct_id, s3_key, line_no
    FROM data_lines ANTI JOIN processed_files USING (s3_key)
    WHERE kind = 'record'
    QUALIFY row_number() OVER (
        PARTITION BY nct_id ORDER BY landed_at DESC, s3_key DESC, line_no DESC) = 1
)
SELECT nct_id, s3_key AS source_key, overall_status, enrollment_count,
    (SELECT count(*) FROM record_sites s WHERE s.s3_key = r.s3_key AND s.line_no = r.line_no)
        AS locations
FROM record_studies r SEMI JOIN winners USING (s3_key, line_no)
UNION ALL
SELECT nct_id, NULL, overall_status, enrollment_count,
    (SELECT count(*) FROM study_locations l WHERE l.nct_id = s.nct_id)
FROM studies s ANTI JOIN winners USING (nct_id)
