"""Fixed schemas of the raw inputs and of the store's tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name and columns.

    `key` is the upsert key: the primary key, or the study ID for a child table. `sort` is the row
    order within fully rewritten files, which lets common filters skip data using Parquet
    statistics.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ("nct_id",)
    sort: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


API_PAGES = Table(
    "api_pages",
    {
        "run_id": "string",
        "page_num": "int",
        "attempt": "int",
        "start_year": "string",
        "page_token": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    key=("run_id", "page_num", "attempt"),
)

LANDING_LINES = Table(
    "landing_lines",
    {"s3_key": "string", "line_no": "int", "line": "string", "landed_at": "timestamp"},
    key=("s3_key", "line_no"),
)

QUERY_REQUESTS = Table(
    "query_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "http_method": "string",
        "query_param": "string",
        "body": "string",
    },
    key=("request_id",),
)

STUDIES = Table(
    "studies",
    {
        "nct_id": "string",
        "brief_title": "string",
        "official_title": "string",
        "acronym": "string",
        "org_study_id": "string",
        "organization_name": "string",
        "organization_class": "string",
        "overall_status": "string",
        "why_stopped": "string",
        "status_verified_date": "string",
        "has_expanded_access": "boolean",
        "start_date": "date",
        "start_date_type": "string",
        "primary_completion_date": "date",
        "primary_completion_date_type": "string",
        "completion_date": "date",
        "completion_date_type": "string",
        "study_first_submit_date": "date",
        "study_first_post_date": "date",
        "last_update_submit_date": "date",
        "last_update_post_date": "date",
        "study_type": "string",
        "allocation": "string",
        "intervention_model": "string",
        "primary_purpose": "string",
        "masking": "string",
        "enrollment_count": "int",
        "enrollment_type": "string",
        "brief_summary": "string",
        "detailed_description": "string",
        "eligibility_criteria": "string",
        "healthy_volunteers": "boolean",
        "sex": "string",
        "minimum_age": "string",
        "maximum_age": "string",
        "lead_sponsor_name": "string",
        "lead_sponsor_class": "string",
        "responsible_party_type": "string",
        "has_dmc": "boolean",
        "is_fda_regulated_drug": "boolean",
        "is_fda_regulated_device": "boolean",
        "is_us_export": "boolean",
        "ipd_sharing": "string",
        "has_results": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    sort=("overall_status", "start_date"),
)

PHASES = Table("study_phases", {"nct_id": "string", "phase": "string"})

CONDITIONS = Table(
    "study_conditions",
    {"nct_id": "string", "condition_name": "string"},
    sort=("condition_name",),
)

INTERVENTIONS = Table(
    "study_interventions",
    {
        "nct_id": "string",
        "intervention_type": "string",
        "name": "string",
        "description": "string",
    },
)

OUTCOMES = Table(
    "study_outcomes",
    {
        "nct_id": "string",
        "outcome_type": "string",
        "measure": "string",
        "description": "string",
        "time_frame": "string",
    },
)

LOCATIONS = Table(
    "study_locations",
    {
        "nct_id": "string",
        "facility": "string",
        "status": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "zip": "string",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
    },
    sort=("country", "nct_id"),
)

SPONSORS = Table(
    "study_sponsors",
    {"nct_id": "string", "sponsor_type": "string", "name": "string", "class": "string"},
)

_MESH_TERM_COLUMNS = {
    "nct_id": "string",
    "mesh_id": "string",
    "term": "string",
    "is_ancestor": "boolean",
}
CONDITION_TERMS = Table("condition_mesh_terms", _MESH_TERM_COLUMNS, sort=("term",))
INTERVENTION_TERMS = Table(
    "intervention_mesh_terms", _MESH_TERM_COLUMNS, sort=("term",)
)

# Exports combine both MeSH term tables, with `branch` as the discriminator column.
MESH_TERMS = Table("mesh_terms", {**_MESH_TERM_COLUMNS, "branch": "string"})
MESH_BRANCHES = {
    CONDITION_TERMS.name: "condition",
    INTERVENTION_TERMS.name: "intervention",
}

LEDGER = Table(
    "processed_files",
    {"s3_key": "string", "studies_upserted": "int", "processed_at": "timestamp"},
    key=("s3_key",),
    sort=("s3_key",),
)

# Lineage: the landing file and line that supplied each study's current version.
STUDY_SOURCES = Table(
    "study_sources",
    {
        "nct_id": "string",
        "s3_key": "string",
        "line_no": "int",
        "landed_at": "timestamp",
    },
    sort=("nct_id",),
)

# Bitmap of the records seen by streaming ingestion, one bit per line in blocks of 64 lines.
STREAMED_LINES = Table(
    "streamed_lines",
    {"s3_key": "string", "block": "int", "record_bits": "bigint"},
    key=("s3_key", "block"),
    sort=("s3_key",),
)

# Input skipped by streaming ingestion: one row per rejected line, plus one row per file with a null
# line_no. The file-level warning is null once the file has at least one valid JSON line.
LOAD_WARNINGS = Table(
    "load_warnings",
    {"s3_key": "string", "line_no": "int", "warning": "string"},
    key=("s3_key", "line_no"),
    sort=("s3_key",),
)

# The attempt that a refresh has landed for each page (null if the page was withdrawn), and the
# store version before the page was first loaded.
LANDED_PAGES = Table(
    "landed_pages",
    {
        "s3_key": "string",
        "run_id": "string",
        "page_num": "int",
        "attempt": "int",
        "base_version": "int",
    },
    key=("s3_key",),
    sort=("s3_key",),
)

# API calls already parsed by a refresh. `records` is null if the call had no usable response.
CALL_READINGS = Table(
    "call_readings",
    {
        **{
            name: sql_type
            for name, sql_type in API_PAGES.columns.items()
            if name != "body"
        },
        "records": "int",
        "next_token": "string",
    },
    key=API_PAGES.key,
    sort=API_PAGES.key,
)

# Free-text sites and sponsors submitted by study teams. These tables are not part of the store.
SITE_SUBMISSIONS = Table(
    "site_submissions",
    {
        name: sql_type
        for name, sql_type in LOCATIONS.columns.items()
        if name != "status"
    },
)
SPONSOR_SUBMISSIONS = Table(
    "sponsor_submissions", {"nct_id": "string", "name": "string"}
)

CHILD_TABLES = (
    PHASES,
    CONDITIONS,
    INTERVENTIONS,
    OUTCOMES,
    LOCATIONS,
    SPONSORS,
    CONDITION_TERMS,
    INTERVENTION_TERMS,
)
EXPORTED_CHILD_TABLES = (
    *(table for table in CHILD_TABLES if table.name not in MESH_BRANCHES),
    MESH_TERMS,
)
EXPORTED_TABLES = (
    API_PAGES,
    LANDING_LINES,
    QUERY_REQUESTS,
    LEDGER,
    STUDIES,
    *EXPORTED_CHILD_TABLES,
    SITE_SUBMISSIONS,
    SPONSOR_SUBMISSIONS,
)
DATA_TABLES = (STUDIES, *CHILD_TABLES)
STORE_TABLES = (*DATA_TABLES, LEDGER)
METADATA_TABLES = (
    STUDY_SOURCES,
    STREAMED_LINES,
    LOAD_WARNINGS,
    LANDED_PAGES,
    CALL_READINGS,
)
