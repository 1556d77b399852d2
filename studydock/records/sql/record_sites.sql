-- uses: record_entries
-- The sites of every record.
SELECT s3_key, line_no, nct_id,
    (row_number() OVER (PARTITION BY s3_key, line_no ORDER BY place))::INTEGER AS position,
    texts['facility'] AS facility, texts['status'] AS status, texts['city'] AS city,
    texts['state'] AS state, texts['country'] AS country, texts['zip'] AS zip,
    try_cast((value -> '$.geoPoint.lat')::VARCHAR AS DECIMAL(9, 6)) AS latitude,
    try_cast((value -> '$.geoPoint.lon')::VARCHAR AS DECIMAL(9, 6)) AS longitude
FROM record_entries
WHERE list = 'locations' AND type = 'OBJECT'
