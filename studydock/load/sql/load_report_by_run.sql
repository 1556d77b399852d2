-- uses: landed_files
SELECT if(grouping(run_id) = 1, 'all', 'run') AS level, run_id,
    count(*) FILTER (NOT known) AS files_processed,
    count(*) FILTER (known) AS files_skipped,
    count(*) FILTER (NOT known AND NOT has_json) AS files_empty,
    coalesce(sum(records) FILTER (NOT known), 0)::BIGINT AS studies_upserted
FROM landed_files
GROUP BY ROLLUP (run_id)
