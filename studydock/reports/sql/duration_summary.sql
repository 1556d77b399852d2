-- uses: timed_studies
SELECT count(*) AS total_studies, round(avg(days))::INTEGER AS avg_duration_days,
    median(days) AS median_duration_days,
    min(days) AS min_duration_days, max(days) AS max_duration_days
FROM timed_studies
