-- uses: taken_pages
SELECT run_id, if(count(s3_key) = 0, 'failed', 'completed') AS status,
    concat('AREA[Phase]Phase1', ' AND AREA[StartDate]RANGE[' || start_year_bound || '-01-01,MAX]')
        AS query_filter,
    start_year AS start_year_filter, count(*)::INTEGER AS total_pages,
    sum(records)::BIGINT AS total_records_fetched,
    coalesce(list(s3_key ORDER BY s3_key) FILTER (s3_key IS NOT NULL), []) AS files
FROM taken_pages
GROUP BY run_id, start_year, start_year_bound
HAVING bool_or(done)
