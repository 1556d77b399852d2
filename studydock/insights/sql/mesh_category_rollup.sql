-- uses: timed_studies
WITH tagged AS (
    SELECT branch, mesh_id, nct_id, min(term) AS term, bool_or(is_ancestor IS NOT TRUE) AS direct
    FROM mesh_terms SEMI JOIN studies USING (nct_id)
    WHERE mesh_id IS NOT NULL
    GROUP BY branch, mesh_id, nct_id
)
SELECT branch, mesh_id, min(term) AS term, count(*) AS studies,
    count(*) FILTER (direct) AS direct_studies, count(days) AS timed_studies,
    round(avg(days))::INTEGER AS avg_duration_days
FROM tagged LEFT JOIN timed_studies USING (nct_id)
GROUP BY branch, mesh_id
