-- uses: child_tables, stored_children
SELECT table_name, count(nct_id) AS row_count
FROM child_tables LEFT JOIN stored_children USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'studies', count(*) FROM studies
UNION ALL SELECT 'processed_files', count(*) FROM processed_files
