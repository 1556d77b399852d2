"""Job entry points that run the analyses on a dataset."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from studydock.insights import geography, profiles, sponsors, subjects, timelines
from studydock.sources.outputs import publish
from studydock.sources.scratch import Scratch
from studydock.sources.tables import Dataset


def study_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites and countries of every study."""
    read = Dataset(spark, data_dir).read
    return geography.count_study_countries(read("studies"), read("study_locations"))


def country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of countries that share studies and measure their overlap."""
    return geography.country_pairs(Dataset(spark, data_dir).read("study_locations"))


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct studies and facilities per country and worldwide, in one pass."""
    return geography.estimate_country_reach(
        Dataset(spark, data_dir).read("study_locations")
    )


def competing_studies_nearby(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = geography.COMPETITOR_RADIUS_KM,
) -> DataFrame:
    """For each not-yet-recruiting study, count nearby recruiting studies that share a condition."""
    read = Dataset(spark, data_dir).read
    return geography.find_nearby_competitors(
        read("studies"), read("study_conditions"), read("study_locations"), radius_km
    )


def study_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild status history from all landed runs, since loading overwrites earlier statuses."""
    return timelines.build_status_history(Dataset(spark, data_dir).landing_lines())


def active_studies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, ended and active studies for each month from 1990 to 2030."""
    return timelines.compute_monthly_activity(Dataset(spark, data_dir).read("studies"))


def duration_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate time to completion per sponsor class, treating unfinished studies as censored.

    `as_of` is the snapshot date of the stored statuses and defaults to today (UTC).
    """
    studies = Dataset(spark, data_dir).read("studies")
    return timelines.compute_survival_curves(studies, as_of or datetime.now(UTC).date())


def mesh_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate study counts and mean durations by MeSH heading, including ancestor headings."""
    read = Dataset(spark, data_dir).read
    return subjects.rollup_by_heading(read("studies"), read("mesh_terms"))


def top_interventions_per_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three interventions per condition by study count."""
    read = Dataset(spark, data_dir).read
    return subjects.top_interventions(
        read("study_conditions"), read("study_interventions")
    )


def eligibility_age_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each study's age limits into years and flag eligibility of children and older adults."""
    return profiles.parse_age_ranges(Dataset(spark, data_dir).read("studies"))


def split_eligibility_criteria(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table with one row per inclusion or exclusion criterion of each study."""
    criteria_df = profiles.criteria(Dataset(spark, data_dir).read("studies"))
    return publish(criteria_df, output or Scratch(spark).path("criteria"))


def study_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one denormalized, nested row per study as NDJSON, for export and search."""
    profiles_df = profiles.profiles(Dataset(spark, data_dir))
    return publish(profiles_df, output or Scratch(spark).path("profiles"), "json")


def sponsor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lead sponsors by study count, with outcomes, median duration and country count."""
    read = Dataset(spark, data_dir).read
    return sponsors.build_sponsor_scorecard(read("studies"), read("study_locations"))


def sponsor_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the sponsor collaboration graph."""
    return sponsors.find_sponsor_networks(
        Dataset(spark, data_dir).read("study_sponsors")
    )


def sponsor_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sponsor's PageRank in the collaboration graph."""
    return sponsors.compute_pagerank(Dataset(spark, data_dir).read("study_sponsors"))
