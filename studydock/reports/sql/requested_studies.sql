-- uses: decoded_requests, timed_studies
-- Each valid call for a duration report with every study that its filters match, or with nulls.
WITH asked AS (
    SELECT request_id, method, name AS query_name, doc -> 'filters' AS filters,
        CASE WHEN json_type(filters, '$.year') = 'VARCHAR'
            THEN nullif(filters ->> 'year', '')::DOUBLE
            WHEN json_type(filters, '$.year') LIKE '%BIGINT'
            THEN nullif((filters ->> 'year')::DOUBLE, 0) END AS year,
        CASE WHEN json_type(filters, '$.healthy_volunteers') = 'BOOLEAN'
            THEN (filters ->> 'healthy_volunteers')::BOOLEAN END AS volunteers,
        ((filters -> 'multicountry')::VARCHAR = 'true') IS TRUE AS several,
        CASE WHEN json_type(filters, '$.country') = 'VARCHAR'
            THEN nullif(filters ->> 'country', '') END AS country
    FROM decoded_requests
    WHERE NOT bad_year AND name IN ('duration_summary', 'duration_histogram', 'duration_by_year',
        'duration_by_sponsor', 'duration_studies')
)
SELECT request_id, method, query_name, nct_id, days, bucket, t.year, sponsor_class
FROM asked a LEFT JOIN timed_studies t
    ON (a.year IS NULL OR a.year = t.year)
    AND (volunteers IS NULL OR volunteers = healthy_volunteers)
    AND if(several, len(countries) > 1, country IS NULL OR list_contains(countries, country))
