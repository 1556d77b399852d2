-- uses: fetched_entries
WITH fetched AS (
    SELECT entry ->> '$.protocolSection.identificationModule.nctId' AS nct_id, entry
    FROM fetched_entries
    WHERE json_type(entry, '$.protocolSection.identificationModule.nctId') = 'VARCHAR'
        AND nct_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY nct_id ORDER BY run_id DESC, page_num DESC, place DESC) = 1
), refreshed AS (
    SELECT CASE WHEN json_type(entry, '$.protocolSection.statusModule.overallStatus') = 'VARCHAR'
            THEN entry ->> '$.protocolSection.statusModule.overallStatus' END AS overall_status,
        if(nct_id IN (SELECT nct_id FROM studies), 'updated', 'inserted') AS action,
        len(list_filter(
            json_type(entry, '$.protocolSection.contactsLocationsModule.locations[*]'),
            lambda kind: kind = 'OBJECT')) AS sites
    FROM fetched
    UNION ALL
    SELECT overall_status, 'kept',
        (SELECT count(*) FROM study_locations l WHERE l.nct_id = s.nct_id)
    FROM studies s ANTI JOIN fetched USING (nct_id)
)
SELECT overall_status, count(*) AS studies,
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated,
    sum(sites)::BIGINT AS locations
FROM refreshed
GROUP BY overall_status
