SELECT DISTINCT country AS label
FROM study_locations SEMI JOIN (FROM studies WHERE overall_status = 'COMPLETED') USING (nct_id)
WHERE country IS NOT NULL
ORDER BY label
