"""Analyses of study topics: MeSH headings, conditions and interventions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.functions.numbers import rounded_mean
from studydock.functions.text import strip
from studydock.operators.overlap import get_top_partners
from studydock.reports.filters import duration, has_valid_duration


def rollup_by_heading(studies: DataFrame, mesh_terms: DataFrame) -> DataFrame:
    """Aggregate study counts and mean duration by branch and heading, including ancestor terms."""
    is_direct = ~F.coalesce("is_ancestor", F.lit(False))
    study_headings = (
        mesh_terms.filter(F.col("mesh_id").isNotNull())
        .groupBy("branch", "mesh_id", "nct_id")
        .agg(F.min("term").alias("term"), F.bool_or(is_direct).alias("direct"))
    )
    durations = studies.select(
        "nct_id", F.when(has_valid_duration(), duration()).alias("days")
    )
    return (
        study_headings.join(durations, "nct_id")
        .groupBy("branch", "mesh_id")
        .agg(
            F.min("term").alias("term"),
            F.count("*").alias("studies"),
            F.count_if("direct").alias("direct_studies"),
            F.count("days").alias("timed_studies"),
            rounded_mean("days").alias("avg_duration_days"),
        )
    )


def top_interventions(
    conditions: DataFrame, interventions: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each condition's most studied interventions, ignoring case and outer whitespace."""
    condition_names = _distinct_normalized_names(conditions, "condition_name", "item")
    ranked = get_top_partners(
        condition_names,
        _distinct_normalized_names(interventions, "name", "partner"),
        limit,
    )
    return ranked.toDF("condition", "place", "intervention", "studies")


def _distinct_normalized_names(df: DataFrame, column: str, alias: str) -> DataFrame:
    names = df.select(
        F.col("nct_id").alias("group"), F.lower(strip(column)).alias(alias)
    )
    return names.filter(F.col(alias) != "").distinct()
