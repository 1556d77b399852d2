-- uses: taken_pages
SELECT run_id, if(bool_or(done), 'finalize', 'fetch_page') AS action,
    count(t.page_num)::INTEGER + 1 AS page_num,
    last(next_token ORDER BY t.page_num) AS page_token,
    coalesce(sum(records), 0)::BIGINT AS total_records, failed_attempts
FROM (SELECT run_id, count(*) - count(answer) AS failed_attempts FROM service_calls GROUP BY run_id)
LEFT JOIN taken_pages t USING (run_id)
GROUP BY run_id, failed_attempts
