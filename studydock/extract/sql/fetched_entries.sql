-- uses: taken_pages
-- The entries of all taken pages.
SELECT run_id, page_num, start_year_bound,
    unnest(json_extract(answer, '$.studies[*]')) AS entry, unnest(range(records)) AS place
FROM taken_pages
