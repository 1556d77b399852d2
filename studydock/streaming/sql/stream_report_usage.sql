-- uses: decoded_requests
SELECT to_timestamp((floor(epoch(received_at) / 86400) - back) * 86400) AS window_start,
    name AS query_name, count(*) AS requests
FROM (SELECT *, unnest(range(7)) AS back FROM decoded_requests WHERE method != 'OPTIONS')
GROUP BY window_start, name
