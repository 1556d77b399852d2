-- uses: landed_files, record_values
WITH repeats AS (
    SELECT s3_key FROM data_lines WHERE kind = 'record' GROUP BY s3_key, nct_id HAVING count(*) > 1
), faults AS (
    SELECT DISTINCT s3_key, line_no
    FROM record_values
    WHERE (path = 'designModule.enrollmentInfo.count' AND type != 'NULL' AND whole IS NULL)
        OR (regexp_matches(path, '\.locations\[\d+\]\.geoPoint\.(lat|lon)$')
            AND type != 'VARCHAR' AND abs(try_cast(value AS DOUBLE)) >= 999.9999995)
), files AS (
    SELECT s3_key, records,
        (SELECT count(*) FROM repeats r WHERE r.s3_key = f.s3_key) AS repeated_ids,
        (SELECT count(*) FROM faults b WHERE b.s3_key = f.s3_key) AS bad_records,
        CASE WHEN NOT has_json THEN 'empty'
            WHEN s3_key IN (FROM repeats UNION SELECT s3_key FROM faults) THEN 'rolled_back'
            ELSE 'committed' END AS outcome
    FROM landed_files f
    WHERE NOT known
), winners AS (
    SELECT nct_id, max(s3_key) AS s3_key
    FROM data_lines JOIN files USING (s3_key)
    WHERE kind = 'record' AND outcome = 'committed'
    GROUP BY nct_id
)
SELECT s3_key, outcome, records, repeated_ids, bad_records,
    (SELECT count(*) FROM winners w WHERE w.s3_key = f.s3_key) AS studies_won
FROM files f
