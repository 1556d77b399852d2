SELECT nct_id, brief_title, overall_status,
    list_sort(list_distinct(array(
        SELECT phase FROM study_phases c WHERE c.nct_id = s.nct_id))) AS phases,
    list_sort(list_distinct(array(
        SELECT condition_name FROM study_conditions c WHERE c.nct_id = s.nct_id))) AS conditions,
    list_sort(list_distinct(array(
        SELECT name FROM study_interventions c WHERE c.nct_id = s.nct_id))) AS interventions,
    list_sort(list_distinct(array(
        SELECT name FROM study_sponsors c
        WHERE c.nct_id = s.nct_id AND sponsor_type = 'collaborator'))) AS collaborators,
    list_sort(list_distinct(array(
        SELECT country FROM study_locations c WHERE c.nct_id = s.nct_id))) AS countries,
    (SELECT count(*) FROM study_locations c WHERE c.nct_id = s.nct_id) AS sites,
    (SELECT count(*) FROM study_outcomes c WHERE c.nct_id = s.nct_id AND outcome_type = 'primary')
        AS primary_outcomes
FROM studies s
