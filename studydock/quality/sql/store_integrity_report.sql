WITH children AS (
    SELECT 'study_phases' AS table_name, nct_id FROM study_phases
    UNION ALL SELECT 'study_conditions', nct_id FROM study_conditions
    UNION ALL SELECT 'study_interventions', nct_id FROM study_interventions
    UNION ALL SELECT 'study_outcomes', nct_id FROM study_outcomes
    UNION ALL SELECT 'study_locations', nct_id FROM study_locations
    UNION ALL SELECT 'study_sponsors', nct_id FROM study_sponsors
    UNION ALL SELECT 'mesh_terms', nct_id FROM mesh_terms
)
SELECT table_name, 'orphan' AS rule, count(c.nct_id) AS checked,
    count(c.nct_id) - count(s.nct_id) AS violations
FROM (SELECT unnest(['study_phases', 'study_conditions', 'study_interventions', 'study_outcomes',
    'study_locations', 'study_sponsors', 'mesh_terms']) AS table_name)
LEFT JOIN children c USING (table_name)
LEFT JOIN studies s ON s.nct_id = c.nct_id
GROUP BY table_name
UNION ALL
SELECT 'studies', 'repeated_key', count(*), count(*) - count(DISTINCT nct_id) FROM studies
UNION ALL
SELECT 'study_phases', 'repeated_key', count(*), count(*) - count(DISTINCT (nct_id, phase))
FROM study_phases
UNION ALL
SELECT 'study_conditions', 'repeated_key', count(*),
    count(*) - count(DISTINCT (nct_id, condition_name))
FROM study_conditions
UNION ALL
SELECT 'study_sponsors', 'repeated_key', count(*),
    count(*) - count(DISTINCT (nct_id, sponsor_type, name))
FROM study_sponsors
UNION ALL
SELECT 'studies', 'date_order', count(*), count(*) FILTER (completion_date < start_date)
FROM studies
UNION ALL
SELECT 'study_locations', 'coordinate_range', count(*),
    count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180)
FROM study_locations
