-- uses: record_values
-- Every record as a row of `studies`, without the two timestamps.
SELECT s3_key, line_no, nct_id,
    max(text) FILTER (path = 'identificationModule.briefTitle') AS brief_title,
    max(text) FILTER (path = 'identificationModule.officialTitle') AS official_title,
    max(text) FILTER (path = 'identificationModule.acronym') AS acronym,
    max(text) FILTER (path = 'identificationModule.orgStudyIdInfo.id') AS org_study_id,
    max(text) FILTER (path = 'identificationModule.organization.fullName') AS organization_name,
    max(text) FILTER (path = 'identificationModule.organization.class') AS organization_class,
    max(text) FILTER (path = 'statusModule.overallStatus') AS overall_status,
    max(text) FILTER (path = 'statusModule.whyStopped') AS why_stopped,
    max(text) FILTER (path = 'statusModule.statusVerifiedDate') AS status_verified_date,
    max(flag) FILTER (path = 'statusModule.expandedAccessInfo.hasExpandedAccess')
        AS has_expanded_access,
    max(day) FILTER (path = 'statusModule.startDateStruct.date') AS start_date,
    max(text) FILTER (path = 'statusModule.startDateStruct.type') AS start_date_type,
    max(day) FILTER (path = 'statusModule.primaryCompletionDateStruct.date')
        AS primary_completion_date,
    max(text) FILTER (path = 'statusModule.primaryCompletionDateStruct.type')
        AS primary_completion_date_type,
    max(day) FILTER (path = 'statusModule.completionDateStruct.date') AS completion_date,
    max(text) FILTER (path = 'statusModule.completionDateStruct.type') AS completion_date_type,
    max(day) FILTER (path = 'statusModule.studyFirstSubmitDate') AS study_first_submit_date,
    max(day) FILTER (path = 'statusModule.studyFirstPostDateStruct.date') AS study_first_post_date,
    max(day) FILTER (path = 'statusModule.lastUpdateSubmitDate') AS last_update_submit_date,
    max(day) FILTER (path = 'statusModule.lastUpdatePostDateStruct.date') AS last_update_post_date,
    max(text) FILTER (path = 'designModule.studyType') AS study_type,
    max(text) FILTER (path = 'designModule.designInfo.allocation') AS allocation,
    max(text) FILTER (path = 'designModule.designInfo.interventionModel') AS intervention_model,
    max(text) FILTER (path = 'designModule.designInfo.primaryPurpose') AS primary_purpose,
    max(text) FILTER (path = 'designModule.designInfo.maskingInfo.masking') AS masking,
    max(whole) FILTER (path = 'designModule.enrollmentInfo.count') AS enrollment_count,
    max(text) FILTER (path = 'designModule.enrollmentInfo.type') AS enrollment_type,
    max(trimmed) FILTER (path = 'descriptionModule.briefSummary') AS brief_summary,
    max(trimmed) FILTER (path = 'descriptionModule.detailedDescription') AS detailed_description,
    max(trimmed) FILTER (path = 'eligibilityModule.eligibilityCriteria') AS eligibility_criteria,
    max(flag) FILTER (path = 'eligibilityModule.healthyVolunteers') AS healthy_volunteers,
    max(text) FILTER (path = 'eligibilityModule.sex') AS sex,
    max(text) FILTER (path = 'eligibilityModule.minimumAge') AS minimum_age,
    max(text) FILTER (path = 'eligibilityModule.maximumAge') AS maximum_age,
    max(text) FILTER (path = 'sponsorCollaboratorsModule.leadSponsor.name') AS lead_sponsor_name,
    max(text) FILTER (path = 'sponsorCollaboratorsModule.leadSponsor.class') AS lead_sponsor_class,
    max(text) FILTER (path = 'sponsorCollaboratorsModule.responsibleParty.type')
        AS responsible_party_type,
    max(flag) FILTER (path = 'oversightModule.oversightHasDmc') AS has_dmc,
    max(flag) FILTER (path = 'oversightModule.isFdaRegulatedDrug') AS is_fda_regulated_drug,
    max(flag) FILTER (path = 'oversightModule.isFdaRegulatedDevice') AS is_fda_regulated_device,
    max(flag) FILTER (path = 'oversightModule.isUsExport') AS is_us_export,
    max(text) FILTER (path = 'ipdSharingStatementModule.ipdSharing') AS ipd_sharing,
    if(bool_or(path = 'hasResults'), max(flag) FILTER (path = 'hasResults'), false) AS has_results
FROM record_values
GROUP BY s3_key, line_no, nct_id
