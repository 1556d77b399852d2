-- uses: decoded_requests
WITH routed AS (
    SELECT request_id, name,
        CASE WHEN method = 'OPTIONS' THEN 'preflight'
            WHEN method = 'POST' AND json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid_body'
            WHEN name IS NULL THEN 'missing_query'
            WHEN name IN ('duration_summary', 'duration_histogram', 'duration_by_year',
                'duration_by_sponsor', 'duration_studies') THEN if(bad_year, 'bad_filter', 'ok')
            WHEN name IN ('summary_stats', 'status_breakdown', 'studies_by_year', 'sponsor_class',
                'top_conditions', 'top_countries', 'fda_regulated', 'intervention_types',
                'recent_studies', 'enrollment_distribution', 'countries_completed') THEN 'ok'
            ELSE 'unknown_query' END AS outcome
    FROM decoded_requests
)
SELECT request_id, outcome,
    CASE WHEN outcome IN ('invalid_body', 'missing_query') THEN 400
        WHEN outcome = 'bad_filter' THEN 500 ELSE 200 END AS status_code,
    CASE WHEN outcome IN ('unknown_query', 'bad_filter', 'ok') THEN name END AS query_name
FROM routed
