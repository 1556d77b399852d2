SELECT nct_id, brief_title, overall_status, start_date::VARCHAR AS start_date,
    lead_sponsor_name, lead_sponsor_class, enrollment_count
FROM studies s
WHERE s.start_date IS NOT NULL
ORDER BY s.start_date DESC, nct_id
LIMIT 25
