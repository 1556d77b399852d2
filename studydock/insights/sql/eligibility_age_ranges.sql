WITH ages AS (
    SELECT DISTINCT text, split_part(trimmed, ' ', 1)::DOUBLE * days / 365.25 AS years
    FROM (
        SELECT text, regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed
        FROM (SELECT unnest([minimum_age, maximum_age]) AS text FROM studies)
    )
    JOIN (VALUES ('year', 365.25), ('month', 365.25 / 12), ('week', 7), ('day', 1),
        ('hour', 1 / 24), ('minute', 1 / 1440)) AS units (unit, days)
        ON regexp_full_match(lower(trimmed), '\d{1,6} ' || unit || 's?')
)
SELECT nct_id, low.years AS min_age_years, high.years AS max_age_years,
    (low.years < 18) IS NOT FALSE AS admits_children,
    (high.years >= 65) IS NOT FALSE AS admits_older_adults
FROM studies
LEFT JOIN ages low ON low.text = minimum_age
LEFT JOIN ages high ON high.text = maximum_age
