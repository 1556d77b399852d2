WITH pairs AS (
    SELECT lower(regexp_replace(condition_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS condition,
        lower(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS intervention,
        count(DISTINCT nct_id) AS studies
    FROM study_conditions JOIN study_interventions USING (nct_id)
    GROUP BY 1, 2
)
SELECT condition,
    (row_number() OVER (PARTITION BY condition ORDER BY studies DESC, intervention))::INTEGER
        AS place,
    intervention, studies
FROM pairs
WHERE condition != '' AND intervention != ''
QUALIFY place <= 3
