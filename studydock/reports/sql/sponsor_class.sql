SELECT coalesce(lead_sponsor_class, 'UNKNOWN') AS label, count(*) AS value
FROM studies
GROUP BY lead_sponsor_class
ORDER BY value DESC, label
