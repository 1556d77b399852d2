-- The studies that duration reports count, with their days, bucket and distinct countries.
SELECT s.*, (completion_date - start_date)::INTEGER AS days, bucket,
    year(completion_date)::INTEGER AS year, coalesce(countries, []) AS countries,
    coalesce(lead_sponsor_class, 'UNKNOWN') AS sponsor_class
FROM studies s
LEFT JOIN (
    SELECT nct_id, list_distinct(list(country)) AS countries FROM study_locations GROUP BY nct_id
) USING (nct_id)
ASOF JOIN (VALUES (0, '< 6 mo'), (180, '6-12 mo'), (365, '1-2 yr'), (730, '2-3 yr'),
    (1095, '3-5 yr'), (1825, '5+ yr')) AS buckets (shortest, bucket)
    ON completion_date - start_date >= shortest
WHERE overall_status = 'COMPLETED'
