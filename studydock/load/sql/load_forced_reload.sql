-- uses: record_studies, flatten_conditions
SELECT nct_id, s3_key AS source_key, overall_status, enrollment_count, last_update_post_date,
    (SELECT count(*) FROM flatten_conditions c WHERE c.nct_id = r.nct_id) AS conditions
FROM record_studies r SEMI JOIN latest_records USING (s3_key, line_no)
UNION ALL
SELECT nct_id, NULL, overall_status, enrollment_count, last_update_post_date,
    (SELECT count(*) FROM study_conditions c WHERE c.nct_id = s.nct_id)
FROM studies s ANTI JOIN latest_records USING (nct_id)
