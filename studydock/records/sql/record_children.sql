-- uses: record_entries
-- One row for each row that a record has in a child table.
SELECT s3_key, line_no, nct_id,
    CASE WHEN module = 'outcomesModule' THEN 'study_outcomes'
        WHEN module LIKE '%BrowseModule' THEN replace(module, 'BrowseModule', '_mesh_terms')
        ELSE 'study_' || list END AS table_name
FROM record_entries
WHERE type = 'OBJECT' AND list IN ('interventions', 'locations', 'meshes', 'ancestors',
    'primaryOutcomes', 'secondaryOutcomes', 'otherOutcomes')
UNION ALL
SELECT s3_key, line_no, nct_id, 'study_' || replace(list, 'collaborators', 'sponsors')
FROM record_entries
WHERE list IN ('phases', 'conditions', 'collaborators') AND label IS NOT NULL
GROUP BY s3_key, line_no, nct_id, list, label
UNION ALL
SELECT s3_key, line_no, nct_id, 'study_sponsors'
FROM record_values
WHERE path = 'sponsorCollaboratorsModule.leadSponsor.name' AND text != ''
