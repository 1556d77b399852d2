"""Jobs that scan and flatten all landing files, whether or not they have been loaded."""

from pyspark.sql import DataFrame, SparkSession

from studydock import schemas
from studydock.records import flatten, lines
from studydock.sources.outputs import publish
from studydock.sources.scratch import Scratch
from studydock.sources.tables import Dataset


def scan_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, malformed, keyless and valid lines in each .ndjson file."""
    return lines.summarize_files(Dataset(spark, data_dir).landing_lines())


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every rejected line to a quarantine table, so that it can be repaired or reported."""
    rejected = lines.get_rejected_lines(Dataset(spark, data_dir).landing_lines())
    return publish(rejected, output or Scratch(spark).path("quarantine"))


def normalize_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw date strings with the normalized date, or null if unparseable."""
    return flatten.parse_record_dates(Dataset(spark, data_dir).landing_lines())


def flatten_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 44 columns of each study's latest record; older records never fill in nulls."""
    return _read_latest_studies(spark, data_dir, *flatten.STUDY_COLUMNS).drop(
        *lines.LINE_KEY
    )


def flatten_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-empty phases from each study's latest record."""
    return _rows(spark, data_dir, schemas.PHASES)


def flatten_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-empty condition names from each study's latest record."""
    return _rows(spark, data_dir, schemas.CONDITIONS)


def flatten_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead sponsor and collaborators from each study's latest record.

    Sponsors are deduplicated by type and name, keeping the first occurrence.
    """
    return _rows(spark, data_dir, schemas.SPONSORS)


def flatten_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered interventions from each study's latest record, keeping duplicates."""
    return _read_numbered_child_rows(spark, data_dir, schemas.INTERVENTIONS).drop(
        "table_name"
    )


def flatten_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered outcomes from each study's latest record: primary, secondary, then other."""
    return _read_numbered_child_rows(spark, data_dir, schemas.OUTCOMES).drop(
        "table_name"
    )


def flatten_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered sites from each study's latest record, with six-decimal coordinates."""
    return _read_numbered_child_rows(spark, data_dir, schemas.LOCATIONS).drop(
        "table_name"
    )


def flatten_mesh_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MeSH terms by branch from each study's latest record: direct terms, then ancestors."""
    terms = _read_numbered_child_rows(
        spark, data_dir, schemas.CONDITION_TERMS, schemas.INTERVENTION_TERMS
    )
    branch_terms = terms.withColumnRenamed("table_name", "branch")
    return branch_terms.replace(schemas.MESH_BRANCHES, subset=["branch"])


def _read_latest_studies(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return flatten.get_latest_studies(Dataset(spark, data_dir).landing_lines(), columns)


def _rows(spark: SparkSession, data_dir: str, table: schemas.Table) -> DataFrame:
    return flatten.explode_child_rows(
        _read_latest_studies(spark, data_dir, table.name), table
    )


def _read_numbered_child_rows(
    spark: SparkSession, data_dir: str, *tables: schemas.Table
) -> DataFrame:
    studies = _read_latest_studies(spark, data_dir, *(table.name for table in tables))
    return flatten.explode_numbered_child_rows(studies, *tables)
