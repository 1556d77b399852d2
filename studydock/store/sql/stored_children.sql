-- One row for each row of a child table.
SELECT 'study_phases' AS table_name, nct_id FROM study_phases
UNION ALL SELECT 'study_conditions', nct_id FROM study_conditions
UNION ALL SELECT 'study_interventions', nct_id FROM study_interventions
UNION ALL SELECT 'study_outcomes', nct_id FROM study_outcomes
UNION ALL SELECT 'study_locations', nct_id FROM study_locations
UNION ALL SELECT 'study_sponsors', nct_id FROM study_sponsors
UNION ALL SELECT branch || '_mesh_terms', nct_id FROM mesh_terms
WHERE branch IN ('condition', 'intervention')
