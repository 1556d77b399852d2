-- uses: timed_studies
WITH placed AS (
    SELECT year, healthy_volunteers, days, NULL AS country, false AS multicountry
    FROM timed_studies
    UNION ALL
    SELECT year, healthy_volunteers, days, unnest(countries), false FROM timed_studies
    UNION ALL
    SELECT year, healthy_volunteers, days, NULL, true FROM timed_studies WHERE len(countries) > 1
)
SELECT year, healthy_volunteers, country, multicountry,
    count(*) AS total_studies, round(avg(days))::INTEGER AS avg_duration_days,
    median(days) AS median_duration_days,
    min(days) AS min_duration_days, max(days) AS max_duration_days
FROM placed
WHERE country IS DISTINCT FROM ''
GROUP BY CUBE (year, healthy_volunteers), country, multicountry
HAVING healthy_volunteers IS NOT NULL OR grouping(healthy_volunteers) = 1
