SELECT count(*) AS total_studies,
    sum(if(overall_status = 'COMPLETED', 1, 0))::BIGINT AS completed,
    sum(if(overall_status = 'RECRUITING', 1, 0))::BIGINT AS recruiting,
    sum(if(overall_status = 'ACTIVE_NOT_RECRUITING', 1, 0))::BIGINT AS active_not_recruiting,
    sum(if(overall_status = 'NOT_YET_RECRUITING', 1, 0))::BIGINT AS not_yet_recruiting,
    sum(if(overall_status = 'TERMINATED', 1, 0))::BIGINT AS terminated,
    sum(if(is_fda_regulated_drug, 1, 0))::BIGINT AS fda_regulated_drug,
    sum(if(has_results, 1, 0))::BIGINT AS has_results,
    sum(if(healthy_volunteers, 1, 0))::BIGINT AS healthy_volunteers
FROM studies
