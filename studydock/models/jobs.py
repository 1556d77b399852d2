"""Jobs that train a model on a dataset and score the studies excluded from training."""

from pyspark.sql import DataFrame, SparkSession

from studydock.models import headings, outcomes
from studydock.sources.tables import Dataset


def predict_study_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict study duration from design, sponsor, sites and subject."""
    read = Dataset(spark, data_dir).read
    return outcomes.predict_duration(
        read("studies"), read("study_locations"), read("mesh_terms")
    )


def predict_early_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk that a study is terminated rather than completed."""
    read = Dataset(spark, data_dir).read
    return outcomes.predict_termination(
        read("studies"), read("study_locations"), read("mesh_terms")
    )


def suggest_mesh_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a condition heading for studies without one, so they appear in heading reports."""
    read = Dataset(spark, data_dir).read
    return headings.predict_headings(
        read("studies"), read("study_conditions"), read("mesh_terms")
    )
