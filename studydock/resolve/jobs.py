"""Jobs that resolve a dataset's sponsors and facilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock.insights.sponsors import build_sponsor_scorecard
from studydock.resolve import facilities, sponsors
from studydock.sources.scratch import materialize
from studydock.sources.tables import Dataset


def resolve_sponsor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sponsor name to its organisation's canonical (most frequent) spelling."""
    read = Dataset(spark, data_dir).read
    return sponsors.resolve(
        sponsors.get_stored_mentions(read("studies"), read("study_sponsors"))
    )


def resolved_sponsor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sponsor scorecard using canonical names, so each organisation appears once."""
    read = Dataset(spark, data_dir).read
    resolved = resolve_sponsor_names(spark, data_dir)
    studies = sponsors.with_canonical_names(
        read("studies"), "lead_sponsor_name", resolved
    )
    return build_sponsor_scorecard(studies, read("study_locations"))


def assign_site_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a facility_id to every site, linking studies to the facility register."""
    locations = Dataset(spark, data_dir).read("study_locations")
    return facilities.assign(locations, facilities.resolve(locations))


def resolve_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the register of distinct facilities with their addresses and site and study counts."""
    locations = Dataset(spark, data_dir).read("study_locations")
    return facilities.build_facility_register(locations, facilities.resolve(locations))


def match_submitted_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each submitted site to a facility and flag whether that facility has a stored site."""
    read = Dataset(spark, data_dir).read
    stored = read("study_locations")
    submitted = read("site_submissions")
    resolved = facilities.resolve(
        stored.unionByName(submitted, allowMissingColumns=True)
    )
    stored_ids = facilities.assign(stored, resolved).select("facility_id").distinct()
    flagged = materialize(stored_ids.withColumn("in_store", F.lit(True)))
    matched = facilities.assign(submitted, resolved).join(
        flagged, "facility_id", "left"
    )
    return matched.select(
        *submitted.columns, "facility_id", "matched_by", "in_store"
    ).fillna(False)


def match_submitted_sponsors(
    spark: SparkSession, data_dir: str, dominance: int = 5
) -> DataFrame:
    """Map each submitted sponsor name to its canonical spelling, whether stored or submitted.

    Submitted names have no class and far more typos than stored ones, so `dominance`, the minimum
    frequency ratio for a typo correction, has a lower default.
    """
    read = Dataset(spark, data_dir).read
    submitted = read("sponsor_submissions")
    stored = sponsors.get_stored_mentions(read("studies"), read("study_sponsors")).drop(
        "class"
    )
    resolved = sponsors.resolve(
        stored.unionByName(submitted).withColumn("class", F.lit("")), dominance
    )
    return resolved.join(submitted.select("name").distinct(), "name", "left_semi")
