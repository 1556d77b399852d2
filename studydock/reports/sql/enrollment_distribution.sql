SELECT label, count(*) AS value
FROM studies
ASOF JOIN (VALUES (-2147483648, '< 10'), (10, '10-49'), (50, '50-99'), (100, '100-249'),
    (250, '250-499'), (500, '500-999'), (1000, '1000+')) AS sizes (smallest, label)
    ON enrollment_count >= smallest
GROUP BY smallest, label
ORDER BY smallest
