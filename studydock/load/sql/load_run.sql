-- uses: landed_files, record_sites
WITH files AS (
    SELECT * FROM landed_files WHERE run_id = (SELECT max(run_id) FROM landed_files)
), winners AS (
    SELECT nct_id, s3_key, line_no
    FROM data_lines JOIN files USING (s3_key)
    WHERE kind = 'record' AND NOT known
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY s3_key DESC, line_no DESC) = 1
)
SELECT run_id, count(*) FILTER (NOT known) AS files_processed,
    count(*) FILTER (known) AS files_skipped,
    sum(if(known, 0, records))::BIGINT AS studies_upserted,
    (SELECT count(*) FROM studies FULL JOIN winners USING (nct_id)) AS studies_after,
    (SELECT count(*) FROM study_locations ANTI JOIN winners USING (nct_id))
        + (SELECT count(*) FROM record_sites SEMI JOIN winners USING (s3_key, line_no))
        AS locations_after
FROM files
GROUP BY run_id
