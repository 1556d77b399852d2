-- uses: timed_studies
SELECT nct_id, brief_title, start_date::VARCHAR AS start_date,
    completion_date::VARCHAR AS completion_date, days AS duration_days, lead_sponsor_name,
    lead_sponsor_class, enrollment_count, healthy_volunteers, len(countries) AS num_countries
FROM timed_studies
WHERE NOT healthy_volunteers
ORDER BY days DESC, nct_id
LIMIT 100
