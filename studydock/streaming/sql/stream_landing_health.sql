-- uses: data_lines
SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS hour_start,
    count(DISTINCT s3_key) AS files, count(*) AS lines, count(nct_id) AS records,
    count(*) FILTER (kind IN ('malformed', 'keyless')) AS rejected
FROM data_lines
GROUP BY hour_start
