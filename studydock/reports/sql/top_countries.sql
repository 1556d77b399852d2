SELECT country AS label, count(*) AS value
FROM (SELECT DISTINCT nct_id, country FROM study_locations WHERE country IS NOT NULL)
GROUP BY label
ORDER BY value DESC, label
LIMIT 15
