SELECT year(start_date)::INTEGER AS year, count(*) AS count
FROM studies
WHERE year(start_date) BETWEEN 1990 AND 2030
GROUP BY 1
ORDER BY 1
