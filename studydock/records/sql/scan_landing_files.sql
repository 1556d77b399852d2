-- uses: data_lines
SELECT s3_key, count(*) AS lines,
    count(*) FILTER (kind = 'blank') AS blank,
    count(*) FILTER (kind = 'malformed') AS malformed,
    count(*) FILTER (kind = 'keyless') AS keyless,
    count(nct_id) AS records,
    count(DISTINCT nct_id) AS studies
FROM data_lines
GROUP BY s3_key
