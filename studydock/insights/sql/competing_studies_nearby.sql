WITH sites AS (
    SELECT DISTINCT nct_id, overall_status, condition_name,
        radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
    FROM studies JOIN study_conditions USING (nct_id) JOIN study_locations USING (nct_id)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
), distances AS (
    SELECT own.nct_id, rival.nct_id AS rival_id,
        2 * 6371 * asin(sqrt(least(1, sin((own.lat - rival.lat) / 2) ** 2
            + cos(own.lat) * cos(rival.lat) * sin((own.lon - rival.lon) / 2) ** 2))) AS km
    FROM sites own JOIN sites rival USING (condition_name)
    WHERE own.overall_status = 'NOT_YET_RECRUITING' AND rival.overall_status = 'RECRUITING'
)
SELECT nct_id, count(DISTINCT rival_id) AS rivals, min(km) AS nearest_km
FROM studies LEFT JOIN (FROM distances WHERE km <= 50) USING (nct_id)
WHERE overall_status = 'NOT_YET_RECRUITING'
GROUP BY nct_id
