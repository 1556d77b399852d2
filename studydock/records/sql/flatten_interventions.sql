-- uses: record_entries, latest_records
SELECT nct_id, (row_number() OVER (PARTITION BY nct_id ORDER BY place))::INTEGER AS position,
    texts['type'] AS intervention_type, texts['name'] AS name,
    texts['description'] AS description
FROM record_entries SEMI JOIN latest_records USING (s3_key, line_no)
WHERE list = 'interventions' AND type = 'OBJECT'
