-- uses: data_lines
-- Every JSON value in every record, with its path from the module on and its reading as a date.
WITH nodes AS (
    SELECT l.s3_key, l.line_no, l.nct_id, t.type, t.value,
        regexp_replace(t.fullkey, '^\$\.((protocol|derived)Section\.)?', '') AS path,
        CASE WHEN t.type = 'VARCHAR' THEN t.value ->> '$' END AS text,
        CASE WHEN t.type = 'BOOLEAN' THEN t.value::BOOLEAN END AS flag,
        CASE WHEN t.type LIKE '%BIGINT' THEN try_cast(t.value AS INTEGER) END AS whole
    FROM data_lines l, json_tree(l.doc) t
    WHERE l.kind = 'record'
)
SELECT *,
    nullif(regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS trimmed,
    CASE WHEN regexp_full_match(trimmed, '\d{4}(-\d\d){0,2}') AND trimmed NOT LIKE '0000%'
        THEN try_cast(left(trimmed || '-01-01', 10) AS DATE) END AS day
FROM nodes
