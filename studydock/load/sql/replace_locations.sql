-- uses: record_sites, latest_pending_records
SELECT nct_id, facility, status, city, state, country, zip, latitude, longitude, false AS reloaded
FROM study_locations ANTI JOIN latest_pending_records USING (nct_id)
UNION ALL
SELECT * EXCLUDE (s3_key, line_no, position), true
FROM record_sites SEMI JOIN latest_pending_records USING (s3_key, line_no)
