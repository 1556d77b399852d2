SELECT month::DATE AS month,
    count(*) FILTER (start_date >= month) AS started,
    count(*) FILTER (completion_date <= last_day(month)) AS ended,
    count(nct_id) AS running, coalesce(sum(enrollment_count), 0)::BIGINT AS enrollment
FROM generate_series(DATE '1990-01-01', DATE '2030-12-01', INTERVAL 1 MONTH) AS months (month)
LEFT JOIN (
    FROM studies WHERE completion_date >= start_date AND overall_status IS DISTINCT FROM 'WITHDRAWN'
) ON start_date <= last_day(month) AND completion_date >= month
GROUP BY months.month
