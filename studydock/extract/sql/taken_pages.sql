-- uses: service_calls
-- The pages that each run takes, found by following it from page to page.
WITH RECURSIVE answers AS (
    SELECT run_id, page_num, page_token, answer,
        nullif(regexp_replace(start_year, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS start_year,
        coalesce(json_array_length(answer, '$.studies'), 0)::INTEGER AS records,
        CASE WHEN json_type(answer, '$.nextPageToken') = 'VARCHAR'
            THEN nullif(answer ->> 'nextPageToken', '') END AS next_token
    FROM service_calls
    WHERE answer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, page_num ORDER BY attempt DESC) = 1
), chain AS (
    SELECT * FROM answers WHERE page_num = 1
    UNION ALL
    SELECT a.* REPLACE (c.start_year AS start_year)
    FROM chain c JOIN answers a ON a.run_id = c.run_id AND a.page_num = c.page_num + 1
    WHERE c.next_token IS NOT NULL
)
SELECT *, next_token IS NULL AS done,
    CASE WHEN records > 0
        THEN printf('registry/raw/%s/page_%04d.ndjson', run_id, page_num) END AS s3_key,
    CASE WHEN regexp_full_match(start_year, '0*(19\d\d|20\d\d|2100)')
        THEN start_year::INTEGER END AS start_year_bound
FROM chain
