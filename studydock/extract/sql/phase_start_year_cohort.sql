SELECT nct_id, start_date, list(DISTINCT phase ORDER BY phase) AS phases
FROM studies JOIN study_phases USING (nct_id)
WHERE start_date >= DATE '2022-01-01'
GROUP BY nct_id, start_date
HAVING bool_or(phase = 'PHASE1')
