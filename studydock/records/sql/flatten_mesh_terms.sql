-- uses: record_entries, latest_records
SELECT nct_id, replace(module, 'BrowseModule', '') AS branch,
    (row_number() OVER (PARTITION BY nct_id, module ORDER BY list DESC, place))::INTEGER
        AS position,
    texts['id'] AS mesh_id, texts['term'] AS term, list = 'ancestors' AS is_ancestor
FROM record_entries SEMI JOIN latest_records USING (s3_key, line_no)
WHERE list IN ('meshes', 'ancestors') AND type = 'OBJECT'
