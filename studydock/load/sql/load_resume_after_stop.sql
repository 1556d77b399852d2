-- uses: upsert_studies, stored_children, record_children
WITH children AS (
    SELECT table_name, nct_id FROM stored_children ANTI JOIN latest_pending_records USING (nct_id)
    UNION ALL
    SELECT table_name, nct_id
    FROM record_children SEMI JOIN latest_pending_records USING (s3_key, line_no)
)
SELECT nct_id, overall_status,
    count(*) FILTER (table_name = 'study_phases') AS phases,
    count(*) FILTER (table_name = 'study_conditions') AS conditions,
    count(*) FILTER (table_name = 'study_interventions') AS interventions,
    count(*) FILTER (table_name = 'study_outcomes') AS outcomes,
    count(*) FILTER (table_name = 'study_locations') AS locations,
    count(*) FILTER (table_name = 'study_sponsors') AS sponsors,
    count(*) FILTER (table_name = 'condition_mesh_terms') AS condition_terms,
    count(*) FILTER (table_name = 'intervention_mesh_terms') AS intervention_terms
FROM upsert_studies LEFT JOIN children USING (nct_id)
GROUP BY nct_id, overall_status
