SELECT condition_name AS label, count(*) AS value
FROM study_conditions
GROUP BY label
ORDER BY value DESC, label
LIMIT 15
