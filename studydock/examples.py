"""Example job invocations with parameters for the sample registry.

The countries, dates and URLs are specific to the sample data and are not used as job defaults.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from studydock.extract import jobs as extract
from studydock.extract.manifests import Origin
from studydock.insights import jobs as insights
from studydock.load import jobs as load
from studydock.reports import jobs as reports
from studydock.reports.filters import DurationFilters

LOAD_TIME = datetime(2026, 7, 1, tzinfo=UTC)
AS_OF_DATE = date(2026, 1, 1)
MIRROR_ORIGIN = Origin(
    "https://mirror.registry.example/studies", "archive.registry.example"
)


def duration_summary_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize durations of patient studies completed in 2021 with a site in Valdoria."""
    filters = DurationFilters(2021, "Valdoria", healthy_volunteers=False)
    return reports.duration_summary(spark, data_dir, filters)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed healthy-volunteer studies per duration bucket."""
    return reports.duration_histogram(
        spark, data_dir, DurationFilters(healthy_volunteers=True)
    )


def duration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean duration by completion year for studies with a site in Valdoria."""
    return reports.duration_by_year(
        spark, data_dir, DurationFilters(country="Valdoria")
    )


def duration_by_sponsor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean duration by sponsor class for multi-country studies."""
    return reports.duration_by_sponsor(
        spark, data_dir, DurationFilters(multicountry=True)
    )


def duration_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 longest completed patient studies."""
    return reports.duration_studies(
        spark, data_dir, DurationFilters(healthy_volunteers=False)
    )


def duration_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the duration dashboard with filter controls that override or cancel each other."""
    filters = DurationFilters.from_controls(
        country="Kestmark",
        multicountry=True,
        with_volunteers=True,
        without_volunteers=True,
    )
    return reports.duration_dashboard(spark, data_dir, filters)


def duration_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-completion survival curve at AS_OF_DATE."""
    return insights.duration_survival_curve(spark, data_dir, AS_OF_DATE)


def phase_start_year_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select stored phase 1 studies that start in 2022 or later."""
    return extract.phase_start_year_cohort(spark, data_dir, start_year=2022)


def upsert_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studies table after an upsert at LOAD_TIME."""
    return load.upsert_studies(spark, data_dir, LOAD_TIME)


def ledger_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after a forced load at LOAD_TIME."""
    return load.ledger_mark(spark, data_dir, LOAD_TIME)


def extract_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill from the mirror, stop it after two pages and resume it."""
    return extract.extract_resume_after_stop(
        spark, data_dir, prefix="backfill/raw/", origin=MIRROR_ORIGIN
    )


def finalize_landed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild manifests with the mirror's API URL and archive bucket."""
    return extract.finalize_landed_runs(spark, data_dir, origin=MIRROR_ORIGIN)
