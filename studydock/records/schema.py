"""The fixed record schema, mapping each table column to its JSON path and type in a study record.

All mappings are Spark SQL expressions over the parsed `record` column. Unlisted fields are
ignored. A missing, null or wrongly typed value becomes null, or an empty array for list fields.
"""

from studydock import schemas
from studydock.functions.json import ENTRY, Json

RECORD = Json.document("record")

_PROTOCOL = RECORD["protocolSection"]
_IDENTIFICATION = _PROTOCOL["identificationModule"]
_STATUS = _PROTOCOL["statusModule"]
_DESIGN = _PROTOCOL["designModule"]
_DESCRIPTION = _PROTOCOL["descriptionModule"]
_ELIGIBILITY = _PROTOCOL["eligibilityModule"]
_SPONSORS = _PROTOCOL["sponsorCollaboratorsModule"]
_OVERSIGHT = _PROTOCOL["oversightModule"]

ENROLLMENT = _DESIGN["enrollmentInfo.count"]
PHASES = _DESIGN["phases"]
CONDITIONS = _PROTOCOL["conditionsModule.conditions"]
COLLABORATORS = _SPONSORS["collaborators"]
SITES = _PROTOCOL["contactsLocationsModule.locations"]
LATITUDE = ENTRY["geoPoint.lat"]
LONGITUDE = ENTRY["geoPoint.lon"]
COORDINATE_TYPE = schemas.LOCATIONS.columns["latitude"]

# Raw values of the `studies` columns: dates are still strings, and nothing is trimmed.
STUDY_FIELDS = {
    "nct_id": _IDENTIFICATION["nctId"].filled_text,
    "brief_title": _IDENTIFICATION["briefTitle"].text,
    "official_title": _IDENTIFICATION["officialTitle"].text,
    "acronym": _IDENTIFICATION["acronym"].text,
    "org_study_id": _IDENTIFICATION["orgStudyIdInfo.id"].text,
    "organization_name": _IDENTIFICATION["organization.fullName"].text,
    "organization_class": _IDENTIFICATION["organization.class"].text,
    "overall_status": _STATUS["overallStatus"].text,
    "why_stopped": _STATUS["whyStopped"].text,
    "status_verified_date": _STATUS["statusVerifiedDate"].text,
    "has_expanded_access": _STATUS["expandedAccessInfo.hasExpandedAccess"].flag,
    "start_date": _STATUS["startDateStruct.date"].text,
    "start_date_type": _STATUS["startDateStruct.type"].text,
    "primary_completion_date": _STATUS["primaryCompletionDateStruct.date"].text,
    "primary_completion_date_type": _STATUS["primaryCompletionDateStruct.type"].text,
    "completion_date": _STATUS["completionDateStruct.date"].text,
    "completion_date_type": _STATUS["completionDateStruct.type"].text,
    "study_first_submit_date": _STATUS["studyFirstSubmitDate"].text,
    "study_first_post_date": _STATUS["studyFirstPostDateStruct.date"].text,
    "last_update_submit_date": _STATUS["lastUpdateSubmitDate"].text,
    "last_update_post_date": _STATUS["lastUpdatePostDateStruct.date"].text,
    "study_type": _DESIGN["studyType"].text,
    "allocation": _DESIGN["designInfo.allocation"].text,
    "intervention_model": _DESIGN["designInfo.interventionModel"].text,
    "primary_purpose": _DESIGN["designInfo.primaryPurpose"].text,
    "masking": _DESIGN["designInfo.maskingInfo.masking"].text,
    "enrollment_count": ENROLLMENT.integer(),
    "enrollment_type": _DESIGN["enrollmentInfo.type"].text,
    "brief_summary": _DESCRIPTION["briefSummary"].text,
    "detailed_description": _DESCRIPTION["detailedDescription"].text,
    "eligibility_criteria": _ELIGIBILITY["eligibilityCriteria"].text,
    "healthy_volunteers": _ELIGIBILITY["healthyVolunteers"].flag,
    "sex": _ELIGIBILITY["sex"].text,
    "minimum_age": _ELIGIBILITY["minimumAge"].text,
    "maximum_age": _ELIGIBILITY["maximumAge"].text,
    "lead_sponsor_name": _SPONSORS["leadSponsor.name"].text,
    "lead_sponsor_class": _SPONSORS["leadSponsor.class"].text,
    "responsible_party_type": _SPONSORS["responsibleParty.type"].text,
    "has_dmc": _OVERSIGHT["oversightHasDmc"].flag,
    "is_fda_regulated_drug": _OVERSIGHT["isFdaRegulatedDrug"].flag,
    "is_fda_regulated_device": _OVERSIGHT["isFdaRegulatedDevice"].flag,
    "is_us_export": _OVERSIGHT["isUsExport"].flag,
    "ipd_sharing": _PROTOCOL["ipdSharingStatementModule.ipdSharing"].text,
    "has_results": f"if({RECORD['hasResults'].type} IS NULL, false, {RECORD['hasResults'].flag})",
}

DATE_FIELDS = tuple(
    name for name in STUDY_FIELDS if schemas.STUDIES.columns[name] == "date"
)
TRIMMED_FIELDS = ("brief_summary", "detailed_description", "eligibility_criteria")


def _struct_sql(fields: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
        + ")"
    )


def _object_rows_sql(items: Json, **fields: str) -> str:
    """Build SQL that maps each object in a JSON array to a struct, keeping duplicates."""
    return items.each(f"if({ENTRY.is_object}, {_struct_sql(fields)}, NULL)")


def _distinct_names_sql(items: Json, column: str) -> str:
    """Build SQL that maps each distinct non-empty string in a JSON array to a struct."""
    names = f"array_distinct({items.each(ENTRY.filled_text)})"
    return f"transform({names}, name -> {_struct_sql({column: 'name'})})"


def _outcomes_sql(outcome_type: str) -> str:
    return _object_rows_sql(
        _PROTOCOL[f"outcomesModule.{outcome_type}Outcomes"],
        outcome_type=f"'{outcome_type}'",
        measure=ENTRY["measure"].text,
        description=ENTRY["description"].text,
        time_frame=ENTRY["timeFrame"].text,
    )


def _sponsors_sql() -> str:
    """Build SQL for the lead sponsor and collaborators, dropping entries without a name.

    Collaborators are deduplicated by name, keeping the first occurrence.
    """

    def sponsor_sql(sponsor_type: str, node: Json) -> str:
        name = node["name"].filled_text
        sponsor_class = node["class"].text
        return _struct_sql(
            {"sponsor_type": f"'{sponsor_type}'", "name": name, "class": sponsor_class}
        )

    lead = sponsor_sql("lead", _SPONSORS["leadSponsor"])
    sponsors = f"concat(array({lead}), {COLLABORATORS.each(sponsor_sql('collaborator', ENTRY))})"
    named_sponsors = f"filter({sponsors}, it -> it.name IS NOT NULL)"
    # Sort by type, name and position so duplicates directly follow their first occurrence.
    sort_struct = _struct_sql(
        {"who": "(it.sponsor_type, it.name)", "place": "place", "it": "it"}
    )
    sorted_sponsors = (
        f"sort_array(transform({named_sponsors}, (it, place) -> {sort_struct}))"
    )
    deduplicated = (
        "filter(list, (mention, at) -> at = 0 OR mention.who != list[at - 1].who)"
    )
    return f"transform(array({sorted_sponsors}), list -> {deduplicated})[0].it"


def _mesh_terms_sql(branch: str) -> str:
    module = RECORD[f"derivedSection.{branch}BrowseModule"]
    term_fields = {"mesh_id": ENTRY["id"].text, "term": ENTRY["term"].text}
    direct_terms = _object_rows_sql(
        module["meshes"], **term_fields, is_ancestor="false"
    )
    ancestor_terms = _object_rows_sql(
        module["ancestors"], **term_fields, is_ancestor="true"
    )
    return f"concat({direct_terms}, {ancestor_terms})"


# Maps each child table to SQL for a record's child rows, as an array of structs without nct_id.
CHILD_LISTS = {
    schemas.PHASES.name: _distinct_names_sql(PHASES, "phase"),
    schemas.CONDITIONS.name: _distinct_names_sql(CONDITIONS, "condition_name"),
    schemas.INTERVENTIONS.name: _object_rows_sql(
        _PROTOCOL["armsInterventionsModule.interventions"],
        intervention_type=ENTRY["type"].text,
        name=ENTRY["name"].text,
        description=ENTRY["description"].text,
    ),
    schemas.OUTCOMES.name: (
        f"concat({_outcomes_sql('primary')}, {_outcomes_sql('secondary')}, {_outcomes_sql('other')})"
    ),
    schemas.LOCATIONS.name: _object_rows_sql(
        SITES,
        facility=ENTRY["facility"].text,
        status=ENTRY["status"].text,
        city=ENTRY["city"].text,
        state=ENTRY["state"].text,
        country=ENTRY["country"].text,
        zip=ENTRY["zip"].text,
        latitude=LATITUDE.number(COORDINATE_TYPE),
        longitude=LONGITUDE.number(COORDINATE_TYPE),
    ),
    schemas.SPONSORS.name: _sponsors_sql(),
    **{
        table: _mesh_terms_sql(branch)
        for table, branch in schemas.MESH_BRANCHES.items()
    },
}
