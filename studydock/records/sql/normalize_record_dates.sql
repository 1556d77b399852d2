-- uses: record_values
SELECT s3_key, line_no, field, text AS raw,
    CASE WHEN day IS NULL THEN 'invalid'
        WHEN length(trimmed) = 4 THEN 'year'
        WHEN length(trimmed) = 7 THEN 'month'
        ELSE 'day' END AS granularity,
    day AS parsed
FROM record_values
JOIN (VALUES
    ('start_date', 'statusModule.startDateStruct.date'),
    ('primary_completion_date', 'statusModule.primaryCompletionDateStruct.date'),
    ('completion_date', 'statusModule.completionDateStruct.date'),
    ('study_first_submit_date', 'statusModule.studyFirstSubmitDate'),
    ('study_first_post_date', 'statusModule.studyFirstPostDateStruct.date'),
    ('last_update_submit_date', 'statusModule.lastUpdateSubmitDate'),
    ('last_update_post_date', 'statusModule.lastUpdatePostDateStruct.date')
) AS fields (field, path) USING (path)
WHERE type = 'VARCHAR'
