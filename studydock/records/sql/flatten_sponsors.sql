-- uses: record_entries, flatten_studies
SELECT nct_id, 'lead' AS sponsor_type, lead_sponsor_name AS name, lead_sponsor_class AS class
FROM flatten_studies
WHERE lead_sponsor_name != ''
UNION ALL
SELECT nct_id, 'collaborator', label, texts['class']
FROM record_entries SEMI JOIN latest_records USING (s3_key, line_no)
WHERE list = 'collaborators' AND label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nct_id, label ORDER BY place) = 1
