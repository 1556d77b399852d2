-- uses: record_studies, latest_pending_records
WITH compared AS (
    SELECT r.nct_id, r.s3_key, s.nct_id IS NOT NULL AS is_stored,
        to_json(r) AS incoming, to_json(s) AS held
    FROM (FROM record_studies SEMI JOIN latest_pending_records USING (s3_key, line_no)) r
    LEFT JOIN studies s ON s.nct_id = r.nct_id
), differences AS (
    SELECT *, list_sort(list_filter(json_keys(incoming), lambda name:
        is_stored AND name NOT IN ('s3_key', 'line_no')
        AND (incoming ->> name) IS DISTINCT FROM (held ->> name))) AS changed_columns
    FROM compared
)
SELECT nct_id,
    CASE WHEN NOT is_stored THEN 'new' WHEN changed_columns = [] THEN 'unchanged' ELSE 'changed' END
        AS change,
    changed_columns, s3_key AS source_key
FROM differences
