WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM studies)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) AS total, total - count(value) AS nulls,
    count(*) FILTER (regexp_full_match(value, '[\s\v\x85\pZ]*')) AS blanks,
    count(DISTINCT value) AS distinct_values,
    (count(value) - blanks) / nullif(total, 0) AS filled_share
FROM (SELECT column_name FROM (DESCRIBE studies)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
