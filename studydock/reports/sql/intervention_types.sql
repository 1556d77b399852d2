SELECT coalesce(intervention_type, 'UNKNOWN') AS label, count(*) AS value
FROM study_interventions
GROUP BY intervention_type
ORDER BY value DESC, label
