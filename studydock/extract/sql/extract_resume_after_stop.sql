-- uses: taken_pages
WITH runs AS (
    SELECT run_id,
        regexp_replace(coalesce(first(start_year ORDER BY page_num, attempt), ''),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS typed,
        CASE WHEN regexp_full_match(typed, '0*(19\d\d|20\d\d|2100)') THEN typed::INTEGER END AS bound
    FROM api_pages
    GROUP BY run_id
)
SELECT run_id,
    if(bool_or(done), if(count(s3_key) = 0, 'failed', 'completed'), 'open') AS status,
    'archive.registry.example' AS bucket, 'backfill/raw/' AS prefix, typed AS start_year,
    concat('AREA[Phase]Phase1', ' AND AREA[StartDate]RANGE[' || bound || '-01-01,MAX]')
        AS query_filter,
    count(t.page_num)::INTEGER + 1 AS page_num, coalesce(sum(records), 0)::BIGINT AS total_records,
    count(s3_key) AS files,
    (typed != '' AND bound IS NULL)::BIGINT + count(*) FILTER (records = 0 AND NOT done) AS warnings
FROM runs LEFT JOIN taken_pages t USING (run_id)
GROUP BY run_id, typed, bound
