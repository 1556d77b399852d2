-- uses: timed_studies
WITH shown AS (FROM timed_studies WHERE len(countries) > 1)
SELECT 'summary' AS panel, unnest(['avg', 'median', 'min', 'max']) AS label, count(*) AS studies,
    unnest([round(avg(days)), round(median(days)), min(days), max(days)])::INTEGER AS days
FROM shown
UNION ALL
SELECT 'histogram', bucket, count(*), min(days) FROM shown GROUP BY bucket
UNION ALL
SELECT 'year', year::VARCHAR, count(*), round(avg(days))::INTEGER
FROM shown WHERE year BETWEEN 1990 AND 2030 GROUP BY year
UNION ALL
SELECT 'sponsor', sponsor_class, count(*), round(avg(days))::INTEGER
FROM shown GROUP BY sponsor_class
UNION ALL
(SELECT 'longest', nct_id, 1, days FROM shown ORDER BY days DESC, nct_id LIMIT 100)
