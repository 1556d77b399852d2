-- uses: timed_studies
SELECT sponsor_class, count(*) AS studies, round(avg(days))::INTEGER AS avg_duration_days
FROM timed_studies
WHERE len(countries) > 1
GROUP BY sponsor_class
ORDER BY avg_duration_days DESC, sponsor_class
