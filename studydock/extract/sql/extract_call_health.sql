-- uses: taken_pages
SELECT run_id, count(*) AS calls, count(answer) AS answered,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status NOT IN (200, 429)) AS refused,
    count(*) FILTER (http_status IS NULL) AS timed_out,
    count(*) FILTER (http_status = 200 AND answer IS NULL) AS unreadable,
    count(answer) - count(DISTINCT page_num) FILTER (answer IS NOT NULL) AS superseded,
    (SELECT count(*)
        FROM taken_pages a JOIN taken_pages b ON b.run_id = a.run_id AND b.page_num = a.page_num + 1
        WHERE a.run_id = c.run_id AND b.page_token IS DISTINCT FROM a.next_token) AS broken_links
FROM service_calls c
GROUP BY run_id
