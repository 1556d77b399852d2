-- uses: child_tables, stored_children
WITH marked AS (
    SELECT table_name,
        nct_id IN (SELECT nct_id FROM studies WHERE overall_status = 'WITHDRAWN') AS deleted
    FROM (SELECT * FROM stored_children UNION ALL SELECT 'studies', nct_id FROM studies)
)
SELECT table_name, count(*) FILTER (deleted) AS rows_deleted,
    count(*) FILTER (NOT deleted) AS rows_after
FROM (SELECT * FROM child_tables UNION ALL SELECT 'studies') LEFT JOIN marked USING (table_name)
GROUP BY table_name
