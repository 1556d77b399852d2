SELECT nct_id, (completion_date - start_date)::INTEGER AS start_end,
    (overall_status = 'COMPLETED' AND start_end >= 0) IS TRUE AS in_reports
FROM studies
