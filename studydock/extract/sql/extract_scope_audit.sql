-- uses: fetched_entries
WITH checked AS (
    SELECT run_id,
        list_contains(entry ->> '$.protocolSection.designModule.phases[*]', 'PHASE1') IS NOT TRUE
            AS wrong_phase,
        regexp_extract(entry ->> '$.protocolSection.statusModule.startDateStruct.date',
            '^[\s\pZ]*(\d{4}(-\d\d){0,2})[\s\pZ]*$', 1) AS start_text,
        start_year_bound > coalesce(year(try_cast(left(start_text || '-01-01', 10) AS DATE)), 0)
            AS too_early
    FROM fetched_entries
)
SELECT run_id, start_year_bound, count(wrong_phase) AS entries,
    count(*) FILTER (wrong_phase) AS other_phase,
    count(*) FILTER (too_early) AS before_bound,
    count(*) FILTER (NOT wrong_phase AND too_early IS NOT TRUE) AS in_scope
FROM taken_pages LEFT JOIN checked USING (run_id)
WHERE page_num = 1
GROUP BY run_id, start_year_bound
