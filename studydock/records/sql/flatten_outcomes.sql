-- uses: record_entries, latest_records
SELECT nct_id,
    (row_number() OVER (PARTITION BY nct_id ORDER BY rank, place))::INTEGER AS position,
    replace(list, 'Outcomes', '') AS outcome_type, texts['measure'] AS measure,
    texts['description'] AS description, texts['timeFrame'] AS time_frame
FROM record_entries SEMI JOIN latest_records USING (s3_key, line_no)
JOIN (VALUES ('primaryOutcomes', 1), ('secondaryOutcomes', 2), ('otherOutcomes', 3))
    AS lists (list, rank) USING (list)
WHERE type = 'OBJECT'
