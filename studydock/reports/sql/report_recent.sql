-- uses: recent_studies
SELECT nct_id, (row_number() OVER (ORDER BY start_date DESC, nct_id))::INTEGER AS place,
    'https://registry.example/study/' || nct_id AS link,
    CASE WHEN length(brief_title) > 70 THEN left(brief_title, 70) || '…'
        ELSE coalesce(nullif(brief_title, ''), '—') END AS title,
    replace(coalesce(nullif(overall_status, ''), 'UNKNOWN'), '_', ' ') AS status,
    start_date,
    coalesce(nullif(lead_sponsor_name, ''), '—') AS sponsor,
    coalesce(nullif(lead_sponsor_class, ''), '—') AS sponsor_class,
    coalesce(enrollment_count::VARCHAR, '—') AS enrollment
FROM recent_studies
