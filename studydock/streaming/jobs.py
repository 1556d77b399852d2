"""Streaming jobs that process all available data in a dataset and return the result.

State and checkpoint are stored under the `state` path. Rerunning with the same path processes only
new files; without a path, a job starts from scratch under the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from studydock.schemas import LEDGER, LOAD_WARNINGS, LOCATIONS
from studydock.sources.scratch import Scratch
from studydock.sources.tables import Dataset
from studydock.store import summaries
from studydock.store.studies import attach_store
from studydock.store.versioned import Store
from studydock.streaming import ingest, monitors, readiness, skipped
from studydock.streaming.totals import StreamingTotals


def stream_ingest_files(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Stream landed lines into the store and return each study with its source file."""
    dataset = Dataset(spark, data_dir)
    store = attach_store(dataset, state)
    ingest.start(dataset.stream("landing_lines"), store).awaitTermination()
    snapshot = store.snapshot()
    studies = summaries.with_source_key(snapshot).select(
        "nct_id", "source_key", "overall_status", "enrollment_count"
    )
    return summaries.with_child_counts(studies, snapshot, LOCATIONS)


def stream_load_warnings(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Incrementally report the lines and files that the streaming load skips."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, state or Scratch(spark).path("state"), [LOAD_WARNINGS])
    lines = dataset.stream("landing_lines")
    skipped.start(lines, dataset.read(LEDGER.name), store).awaitTermination()
    return skipped.read(store.snapshot())


def stream_status_breakdown(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Incrementally count studies by current status as files land."""
    return _refresh_totals(
        monitors.STATUS_BREAKDOWN, Dataset(spark, data_dir), "landing_lines", state
    )


def stream_landing_health(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Track hourly volume and reject counts for the landing area."""
    return _refresh_totals(
        monitors.LANDING_HEALTH, Dataset(spark, data_dir), "landing_lines", state
    )


def stream_report_usage(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Count requests per report over sliding seven-day windows."""
    return _refresh_totals(
        monitors.REPORT_USAGE, Dataset(spark, data_dir), "query_requests", state
    )


def stream_run_readiness(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Report whether and when all files in each manifest landed, making the run ready to load."""
    path = state or Scratch(spark).path("state")
    readiness.start(
        Dataset(spark, data_dir).stream("landing_lines"), path
    ).awaitTermination()
    return readiness.read(spark, path)


def _refresh_totals(
    totals: StreamingTotals, dataset: Dataset, table_name: str, state: str | None
) -> DataFrame:
    path = state or Scratch(dataset.spark).path("state")
    totals.start(dataset.stream(table_name), path).awaitTermination()
    return totals.read(dataset.spark, path)
