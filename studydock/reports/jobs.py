"""Jobs that run the reports and dashboards over a dataset.

Duration jobs cover all completed studies unless they are given `filters`. Without an output path,
a job writes to a new directory under the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock.reports import cube, dashboards, display, durations, requests
from studydock.reports.catalog import run_report
from studydock.reports.filters import DurationFilters, duration, has_valid_duration
from studydock.sources.outputs import publish
from studydock.sources.scratch import Scratch
from studydock.sources.tables import Dataset

NO_FILTERS = DurationFilters()


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary counts of studies by status and flag."""
    return run_report(Dataset(spark, data_dir), "summary_stats")


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies per overall status."""
    return run_report(Dataset(spark, data_dir), "status_breakdown")


def studies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies per start year, from 1990 to 2030."""
    return run_report(Dataset(spark, data_dir), "studies_by_year")


def sponsor_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies per lead sponsor class."""
    return run_report(Dataset(spark, data_dir), "sponsor_class")


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 conditions by study count."""
    return run_report(Dataset(spark, data_dir), "top_conditions")


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by study count."""
    return run_report(Dataset(spark, data_dir), "top_countries")


def fda_regulated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies with and without an FDA-regulated drug."""
    return run_report(Dataset(spark, data_dir), "fda_regulated")


def intervention_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interventions per type."""
    return run_report(Dataset(spark, data_dir), "intervention_types")


def recent_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 studies with the latest start dates."""
    return run_report(Dataset(spark, data_dir), "recent_studies")


def enrollment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies by enrollment size."""
    return run_report(Dataset(spark, data_dir), "enrollment_distribution")


def countries_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country filter options: countries where a completed study has a site."""
    return run_report(Dataset(spark, data_dir), "countries_completed")


def study_duration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `studies` with the duration in a `start_end` column.

    Returns each study's duration and whether the duration reports include it.
    """
    studies = (
        Dataset(spark, data_dir).read("studies").withColumn("start_end", duration())
    )
    published = publish(studies, output or Scratch(spark).path("studies"))
    in_reports = F.coalesce(has_valid_duration(), F.lit(False))
    return published.select("nct_id", "start_end", in_reports.alias("in_reports"))


def duration_summary(
    spark: SparkSession, data_dir: str, filters: DurationFilters = NO_FILTERS
) -> DataFrame:
    """Compute the count and the mean, exact median, min and max duration of completed studies."""
    return run_report(Dataset(spark, data_dir), "duration_summary", filters)


def duration_histogram(
    spark: SparkSession, data_dir: str, filters: DurationFilters = NO_FILTERS
) -> DataFrame:
    """Count completed studies per duration bucket."""
    return run_report(Dataset(spark, data_dir), "duration_histogram", filters)


def duration_by_year(
    spark: SparkSession, data_dir: str, filters: DurationFilters = NO_FILTERS
) -> DataFrame:
    """Compute the mean duration per completion year."""
    return run_report(Dataset(spark, data_dir), "duration_by_year", filters)


def duration_by_sponsor(
    spark: SparkSession, data_dir: str, filters: DurationFilters = NO_FILTERS
) -> DataFrame:
    """Compute the mean duration per sponsor class."""
    return run_report(Dataset(spark, data_dir), "duration_by_sponsor", filters)


def duration_studies(
    spark: SparkSession, data_dir: str, filters: DurationFilters = NO_FILTERS
) -> DataFrame:
    """Return the 100 longest completed studies with their country counts."""
    return run_report(Dataset(spark, data_dir), "duration_studies", filters)


def duration_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the duration summary for every filter combination as a lookup table."""
    dataset = Dataset(spark, data_dir)
    summaries = cube.build_summaries(
        NO_FILTERS.apply(dataset), dataset.read("study_locations")
    )
    return summaries.select("filters.*", "*").drop("filters")


def completion_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the completion year filter, latest first."""
    return durations.completion_years(NO_FILTERS.apply(Dataset(spark, data_dir)))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of duration per sponsor class."""
    return durations.approximate_quantiles(NO_FILTERS.apply(Dataset(spark, data_dir)))


def report_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studies with the latest start dates, formatted for display."""
    return display.format_recent_table(recent_studies(spark, data_dir))


def report_longest(
    spark: SparkSession, data_dir: str, filters: DurationFilters = NO_FILTERS
) -> DataFrame:
    """Return the longest studies, formatted for display."""
    return display.format_longest_table(duration_studies(spark, data_dir, filters))


def overview_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all overview dashboard panels and return them as one DataFrame."""
    return dashboards.overview(
        Dataset(spark, data_dir), output or Scratch(spark).path("overview")
    )


def duration_dashboard(
    spark: SparkSession,
    data_dir: str,
    filters: DurationFilters = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Write all duration dashboard panels for the given filters."""
    output_dir = output or Scratch(spark).path("duration")
    return dashboards.duration(Dataset(spark, data_dir), output_dir, filters)


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, validate and route every logged request to the report service."""
    return requests.route(Dataset(spark, data_dir).read("query_requests"))


def answer_duration_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all logged `duration_summary` requests, applying each request's own filters."""
    dataset = Dataset(spark, data_dir)
    summaries = cube.build_summaries(
        NO_FILTERS.apply(dataset), dataset.read("study_locations")
    )
    return requests.answer_summaries(dataset.read("query_requests"), summaries)


def answer_panel_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all logged requests for the duration charts and the longest studies report."""
    dataset = Dataset(spark, data_dir)
    panels = cube.panels(NO_FILTERS.apply(dataset), dataset.read("study_locations"))
    return requests.answer_panels(dataset.read("query_requests"), panels)
