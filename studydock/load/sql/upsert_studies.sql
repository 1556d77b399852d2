-- uses: record_studies, latest_pending_records
SELECT r.* EXCLUDE (s3_key, line_no),
    if(s.nct_id IS NULL, TIMESTAMPTZ '2026-07-01 00:00:00+00', s.created_at) AS created_at,
    TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at,
    if(s.nct_id IS NULL, 'inserted', 'updated') AS action
FROM (FROM record_studies SEMI JOIN latest_pending_records USING (s3_key, line_no)) r
LEFT JOIN studies s ON s.nct_id = r.nct_id
UNION ALL
SELECT *, 'kept' FROM studies ANTI JOIN latest_pending_records USING (nct_id)
