-- uses: child_tables, stored_children, record_children, latest_pending_records
WITH fates AS (
    SELECT table_name,
        if(nct_id IN (SELECT nct_id FROM latest_pending_records), 'deleted', 'kept') AS fate
    FROM stored_children
    UNION ALL
    SELECT table_name, 'inserted'
    FROM record_children SEMI JOIN latest_pending_records USING (s3_key, line_no)
)
SELECT table_name,
    count(*) FILTER (fate != 'inserted') AS rows_before,
    count(*) FILTER (fate = 'deleted') AS rows_deleted,
    count(*) FILTER (fate = 'inserted') AS rows_inserted,
    count(*) FILTER (fate != 'deleted') AS rows_after
FROM child_tables LEFT JOIN fates USING (table_name)
GROUP BY table_name
