-- The names of the child tables.
SELECT unnest(['study_phases', 'study_conditions', 'study_interventions', 'study_outcomes',
    'study_locations', 'study_sponsors', 'condition_mesh_terms', 'intervention_mesh_terms'])
    AS table_name
