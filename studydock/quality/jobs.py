"""Data quality jobs for landed data and the store."""

from pyspark.sql import DataFrame, SparkSession

from studydock.load.ledger import read_pending_lines
from studydock.quality import constraints, drift, integrity, reconcile
from studydock.records.flatten import STUDY_COLUMNS, get_latest_studies
from studydock.schemas import EXPORTED_CHILD_TABLES
from studydock.sources.scratch import Scratch, materialize
from studydock.sources.tables import Dataset


def incoming_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, not-null and uniqueness constraint violations in the landed records."""
    return constraints.build_constraint_report(Dataset(spark, data_dir).landing_lines())


def store_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows, duplicate keys and out-of-range values in the stored tables."""
    return integrity.build_integrity_report(
        Dataset(spark, data_dir), EXPORTED_CHILD_TABLES
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in `studies`."""
    return integrity.profile_completeness(Dataset(spark, data_dir).read("studies"))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed run against its manifest for missing or unexpected files and records."""
    return reconcile.manifest_reconciliation(
        Dataset(spark, data_dir).read("landing_lines")
    )


def pending_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which studies the next load would insert or update, and the changed columns."""
    dataset = Dataset(spark, data_dir)
    with Scratch(spark) as scratch:
        lines = read_pending_lines(
            dataset.landing(), dataset.read("processed_files"), scratch
        )
        incoming = materialize(get_latest_studies(lines, STUDY_COLUMNS))
    return reconcile.detect_study_changes(incoming, dataset.read("studies"))


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in the landed records, with its first and last file."""
    return drift.build_field_inventory(Dataset(spark, data_dir).landing_lines())
