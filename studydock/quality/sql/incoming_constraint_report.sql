-- uses: record_entries
WITH lists AS (
    SELECT name, count(place) AS entries, count(label) AS named,
        count(DISTINCT (s3_key, line_no, label)) FILTER (label IS NOT NULL) AS different
    FROM (VALUES ('phase'), ('condition'), ('collaborator')) AS names (name)
    LEFT JOIN record_entries ON list = name || 's'
    GROUP BY name
)
SELECT 'study_key' AS rule, count(*) AS checked, count(*) - count(nct_id) AS violations
FROM data_lines WHERE kind IN ('record', 'keyless')
UNION ALL
SELECT 'study_unique', count(*), count(*) - count(DISTINCT (s3_key, nct_id))
FROM data_lines WHERE kind = 'record'
UNION ALL SELECT name || '_filled', entries, entries - named FROM lists
UNION ALL SELECT name || '_unique', named, named - different FROM lists
