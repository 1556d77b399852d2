SELECT if(is_fda_regulated_drug, 'FDA Regulated', 'Not FDA Regulated') AS label, count(*) AS value
FROM studies
WHERE is_fda_regulated_drug IS NOT NULL
GROUP BY label
ORDER BY value DESC, label
