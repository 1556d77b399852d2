-- uses: timed_studies
SELECT lead_sponsor_name, rank() OVER (ORDER BY count(*) DESC) AS place, count(*) AS studies,
    count(*) FILTER (overall_status = 'COMPLETED') AS completed,
    count(*) FILTER (overall_status = 'TERMINATED') AS terminated,
    count(*) FILTER (overall_status = 'COMPLETED' AND has_results) AS with_results,
    median(days) AS median_duration_days,
    (SELECT count(DISTINCT country) FROM studies led JOIN study_locations USING (nct_id)
        WHERE led.lead_sponsor_name = s.lead_sponsor_name) AS countries
FROM studies s LEFT JOIN (SELECT nct_id, days FROM timed_studies) USING (nct_id)
WHERE lead_sponsor_name IS NOT NULL
GROUP BY lead_sponsor_name
