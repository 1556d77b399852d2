"""Precompute the duration reports for every filter combination, so each request is a lookup.

A combination is stored in the `filters` struct with FILTER_FIELDS, where null means 'any'.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydock.functions.numbers import bucket, rounded_mean
from studydock.reports import durations
from studydock.reports.overview import CHARTED_YEARS, in_years, study_countries

FILTER_FIELDS = ("year", "healthy_volunteers", "country", "multicountry")


def build_summaries(studies: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute `durations.summary` for each filter combination that matches at least one study."""
    counts = (
        _explode_filter_combinations(studies, locations)
        .groupBy("filters", "duration_days")
        .count()
    )
    return counts.groupBy("filters").agg(*durations.summary_aggregates(F.col("count")))


def panels(studies: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the four non-summary duration reports for each filter combination.

    Returns (filters, query_name, label, studies, days). `days` is the minimum duration in a
    histogram bucket, the mean for a year or sponsor class, or the duration of one of the longest
    studies. Longest-study rows use the study ID as their label, and only they populate the
    additional columns from `durations.longest`.
    """
    exploded = _explode_filter_combinations(studies, locations)
    days = F.col("duration_days")
    year = F.when(
        in_years("completion_date", *CHARTED_YEARS), F.year("completion_date")
    )
    is_histogram = F.col("query_name") == "duration_histogram"
    days_agg = F.when(is_histogram, F.min(days)).otherwise(rounded_mean(days))
    chart_rows = (
        exploded.select(
            "filters",
            days,
            bucket(days, durations.DURATION_BUCKETS).alias("duration_histogram"),
            year.cast("string").alias("duration_by_year"),
            durations.sponsor_class().alias("duration_by_sponsor"),
        )
        .unpivot(["filters", "duration_days"], None, "query_name", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("filters", "query_name", "label")
        .agg(F.count("*").alias("studies"), days_agg.alias("days"))
    )
    # Spark applies the top-N limit for each filter combination before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("filters").orderBy(days.desc(), "nct_id")
    )
    longest = exploded.withColumn("place", rank).filter(
        F.col("place") <= durations.LONGEST_STUDIES
    )
    details = durations.with_study_details(
        studies, durations.count_countries_per_study(locations)
    )
    enriched = longest.select("filters", "nct_id").join(details, "nct_id")
    study_rows = enriched.withColumnsRenamed(
        {"nct_id": "label", "duration_days": "days"}
    ).withColumns({"query_name": F.lit("duration_studies"), "studies": F.lit(1)})
    return chart_rows.unionByName(study_rows, allowMissingColumns=True)


def _explode_filter_combinations(studies: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per study and matching combination, at most four per location filter."""
    countries = study_countries(locations)
    multicountry_studies = (
        countries.groupBy("nct_id").count().filter(F.col("count") > 1)
    )
    # An empty country name counts towards multicountry, but cannot be used as a filter value.
    named_countries = countries.filter(F.col("country") != "")
    location_filters = named_countries.withColumn(
        "multicountry", F.lit(False)
    ).unionByName(
        multicountry_studies.select("nct_id", F.lit(True).alias("multicountry")),
        allowMissingColumns=True,
    )
    any_location_rows = studies.withColumn("multicountry", F.lit(False))

    def explode_with_wildcard(value: Column) -> Column:
        return F.explode(F.array_distinct(F.array(value, F.lit(None))))

    return (
        studies.join(location_filters, "nct_id")
        .unionByName(any_location_rows, allowMissingColumns=True)
        .withColumn("year", explode_with_wildcard(F.year("completion_date")))
        .withColumn(
            "healthy_volunteers", explode_with_wildcard(F.col("healthy_volunteers"))
        )
        .withColumn("filters", F.struct(*FILTER_FIELDS))
        .drop(*FILTER_FIELDS)
    )
