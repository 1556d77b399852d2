-- The distinct lines of data files, each with its parsed value, study id, status and kind.
WITH trimmed AS (
    SELECT DISTINCT *, regexp_replace(line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text
    FROM landing_lines
    WHERE ends_with(s3_key, '.ndjson')
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM trimmed
), keyed AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.protocolSection.identificationModule.nctId') = 'VARCHAR'
            THEN nullif(doc ->> '$.protocolSection.identificationModule.nctId', '') END AS nct_id,
        CASE WHEN json_type(doc, '$.protocolSection.statusModule.overallStatus') = 'VARCHAR'
            THEN doc ->> '$.protocolSection.statusModule.overallStatus' END AS overall_status
    FROM parsed
)
SELECT s3_key, line_no, line, landed_at, doc, nct_id, overall_status,
    CASE WHEN text = '' THEN 'blank'
        WHEN NOT json_valid(text) THEN 'malformed'
        WHEN nct_id IS NULL THEN 'keyless'
        ELSE 'record' END AS kind
FROM keyed
