WITH times AS (
    SELECT coalesce(lead_sponsor_class, 'UNKNOWN') AS sponsor_class, overall_status,
        (CASE WHEN overall_status IN ('COMPLETED', 'TERMINATED') THEN completion_date
            WHEN overall_status IN
                ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION')
            THEN DATE '2026-01-01' END - start_date)::INTEGER AS days
    FROM studies
), steps AS (
    SELECT sponsor_class, days,
        (SELECT count(*) FROM times r WHERE r.sponsor_class = t.sponsor_class AND r.days >= t.days)
            AS at_risk,
        count(*) AS completed
    FROM times t
    WHERE overall_status = 'COMPLETED' AND days >= 0
    GROUP BY sponsor_class, days
)
SELECT *,
    product(1 - completed / at_risk) OVER (PARTITION BY sponsor_class ORDER BY days)
        AS still_running
FROM steps
