-- uses: requested_studies, timed_studies
WITH answers AS (
    SELECT request_id, query_name,
        CASE query_name
            WHEN 'duration_histogram' THEN bucket
            WHEN 'duration_by_year' THEN CASE WHEN year BETWEEN 1990 AND 2030 THEN year::VARCHAR END
            WHEN 'duration_by_sponsor' THEN sponsor_class
            WHEN 'duration_studies' THEN nct_id END AS label,
        count(*) AS studies,
        if(query_name = 'duration_histogram', min(r.days), round(avg(r.days)))::INTEGER AS days
    FROM requested_studies r
    WHERE label IS NOT NULL
    GROUP BY request_id, query_name, label
    QUALIFY query_name != 'duration_studies'
        OR row_number() OVER (PARTITION BY request_id ORDER BY min(r.days) DESC, label) <= 100
), calls AS (
    SELECT DISTINCT request_id, query_name
    FROM requested_studies
    WHERE query_name != 'duration_summary'
)
SELECT request_id, query_name, label, coalesce(a.studies, 0) AS studies, a.days, brief_title,
    start_date::VARCHAR AS start_date, completion_date::VARCHAR AS completion_date,
    lead_sponsor_name, lead_sponsor_class, enrollment_count, healthy_volunteers,
    len(countries) AS num_countries
FROM calls
LEFT JOIN answers a USING (request_id, query_name)
LEFT JOIN timed_studies t ON t.nct_id = if(query_name = 'duration_studies', label, NULL)
