SELECT nct_id, count(l.nct_id) AS sites, count(DISTINCT country) AS num_countries,
    num_countries > 1 AS multicountry
FROM studies LEFT JOIN study_locations l USING (nct_id)
GROUP BY nct_id
