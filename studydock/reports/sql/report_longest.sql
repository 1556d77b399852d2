-- uses: timed_studies
SELECT nct_id, (row_number() OVER (ORDER BY days DESC, nct_id))::INTEGER AS place,
    coalesce(nullif(brief_title, ''), '—') AS title,
    coalesce(nullif(lead_sponsor_name, ''), '—') AS sponsor,
    days AS duration_days,
    coalesce(round(100 * days / nullif(max(days) OVER (), 0)), 0)::INTEGER AS percent_of_longest,
    len(t.countries) || if(len(t.countries) > 1, ' countries', '') AS countries,
    if(healthy_volunteers, 'Yes', 'No') AS healthy
FROM timed_studies t
QUALIFY place <= 100
