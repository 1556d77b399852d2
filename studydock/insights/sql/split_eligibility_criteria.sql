WITH pieces AS (
    SELECT nct_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT nct_id, string_split(eligibility_criteria, chr(10)) AS parts FROM studies)
), lines AS (
    SELECT nct_id, place, regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS line,
        regexp_full_match(lower(line), '(in|ex)clusion criteria:?') AS is_heading
    FROM pieces
)
SELECT c.nct_id, (row_number() OVER (PARTITION BY c.nct_id ORDER BY c.place))::INTEGER AS position,
    coalesce(lower(left(h.line, 9)), 'unspecified') AS kind,
    regexp_replace(c.line, '^([*•-]|[0-9]+[.)])[\s\v\x85\pZ]+', '') AS criterion
FROM (FROM lines WHERE line != '' AND NOT is_heading) c
ASOF LEFT JOIN (FROM lines WHERE is_heading) h ON h.nct_id = c.nct_id AND c.place > h.place
