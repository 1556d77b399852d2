-- uses: summary_stats, status_breakdown, studies_by_year, sponsor_class, intervention_types
-- uses: top_conditions, top_countries, enrollment_distribution
SELECT 'cards' AS panel, label, value
FROM (SELECT * EXCLUDE (not_yet_recruiting) FROM summary_stats)
UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'status', * FROM status_breakdown
UNION ALL SELECT 'year', year::VARCHAR, count FROM studies_by_year
UNION ALL SELECT 'sponsor_class', * FROM sponsor_class
UNION ALL SELECT 'intervention_type', * FROM intervention_types
UNION ALL SELECT 'condition', * FROM top_conditions
UNION ALL SELECT 'country', * FROM top_countries
UNION ALL SELECT 'enrollment', * FROM enrollment_distribution
