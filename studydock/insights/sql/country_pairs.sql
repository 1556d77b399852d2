WITH hosts AS (
    SELECT country, list(DISTINCT nct_id) AS ids
    FROM study_locations
    WHERE country != ''
    GROUP BY country
)
SELECT a.country AS country_a, b.country AS country_b, len(list_intersect(a.ids, b.ids)) AS studies,
    len(list_intersect(a.ids, b.ids)) / list_unique(a.ids || b.ids) AS overlap
FROM hosts a JOIN hosts b ON a.country < b.country AND list_has_any(a.ids, b.ids)
