-- uses: requested_studies
SELECT request_id, count(days) AS total_studies, round(avg(days))::INTEGER AS avg_duration_days,
    median(days) AS median_duration_days,
    min(days) AS min_duration_days, max(days) AS max_duration_days
FROM requested_studies
WHERE method = 'POST' AND query_name = 'duration_summary'
GROUP BY request_id
