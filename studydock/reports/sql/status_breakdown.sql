SELECT overall_status AS label, count(*) AS value
FROM studies
GROUP BY label
ORDER BY value DESC, label NULLS FIRST
