-- uses: timed_studies
SELECT year, count(*) AS studies, round(avg(days))::INTEGER AS avg_duration_days
FROM timed_studies
WHERE year BETWEEN 1990 AND 2030 AND list_contains(countries, 'Valdoria')
GROUP BY year
ORDER BY year
