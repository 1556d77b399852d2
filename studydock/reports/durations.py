"""Duration reports. `timed` holds studies with `duration_days`, from `DurationFilters.apply`.

Exact medians are cheap here: Spark's `percentile` keeps one count per distinct value in both the
partial and final aggregation, and whole-day durations have low cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.functions.numbers import bucket, rounded_mean, rounded_ratio, total
from studydock.reports.overview import CHARTED_YEARS, UNKNOWN, in_years, study_countries

LONGEST_STUDIES = 100

# Maps each bucket label to its exclusive upper bound in days.
DURATION_BUCKETS = {
    "< 6 mo": 180,
    "6-12 mo": 365,
    "1-2 yr": 730,
    "2-3 yr": 1095,
    "3-5 yr": 1825,
    "5+ yr": None,
}

# The only study columns that the duration reports read.
STUDY_COLUMNS = (
    "nct_id",
    "brief_title",
    "start_date",
    "completion_date",
    "duration_days",
    "lead_sponsor_name",
    "lead_sponsor_class",
    "enrollment_count",
    "healthy_volunteers",
)

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def summary(timed: DataFrame) -> DataFrame:
    """Return one row with the study count and the mean, exact median, min and max duration."""
    return timed.agg(*summary_aggregates(F.lit(1)))


def histogram(timed: DataFrame) -> DataFrame:
    """Count studies per duration bucket, with the minimum observed duration as `sort_key`."""
    return (
        timed.groupBy(bucket(F.col("duration_days"), DURATION_BUCKETS).alias("bucket"))
        .agg(F.count("*").alias("count"), F.min("duration_days").alias("sort_key"))
        .orderBy("sort_key")
    )


def by_year(timed: DataFrame) -> DataFrame:
    """Compute the mean duration per completion year within CHARTED_YEARS."""
    in_range = timed.filter(in_years("completion_date", *CHARTED_YEARS))
    return _mean_duration_by_group(
        in_range, F.year("completion_date").alias("year")
    ).orderBy("year")


def by_sponsor(timed: DataFrame) -> DataFrame:
    """Compute the mean duration per sponsor class, longest first."""
    return _mean_duration_by_group(timed, sponsor_class()).orderBy(
        F.desc("avg_duration_days"), "sponsor_class"
    )


def longest(
    timed: DataFrame, locations: DataFrame, limit: int = LONGEST_STUDIES
) -> DataFrame:
    """Return the top `limit` studies by duration, each with its country count."""
    sort_keys = (F.desc("duration_days"), "nct_id")
    top_n = timed.select(*STUDY_COLUMNS).orderBy(*sort_keys).limit(limit)
    # The limit bounds the broadcast size, and only the selected studies' sites are shuffled.
    sites = locations.join(F.broadcast(top_n.select("nct_id")), "nct_id", "left_semi")
    return with_study_details(
        top_n, F.broadcast(count_countries_per_study(sites))
    ).orderBy(*sort_keys)


def count_countries_per_study(locations: DataFrame) -> DataFrame:
    return (
        study_countries(locations)
        .groupBy("nct_id")
        .agg(F.count("*").alias("num_countries"))
    )


def with_study_details(timed: DataFrame, country_counts: DataFrame) -> DataFrame:
    """Build rows for the longest studies report, joining in `count_countries_per_study` output."""
    joined = timed.select(*STUDY_COLUMNS).join(country_counts, "nct_id", "left")
    date_strings = {
        name: F.col(name).cast("string") for name in ("start_date", "completion_date")
    }
    return joined.fillna(0, ["num_countries"]).withColumns(date_strings)


def completion_years(timed: DataFrame) -> DataFrame:
    """Return the options for the completion year filter, latest first."""
    return by_year(timed).select("year").orderBy(F.desc("year"))


def approximate_quantiles(timed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate duration quantiles per sponsor class, with rank error <= study count / accuracy."""
    estimates = F.percentile_approx("duration_days", list(QUANTILES.values()), accuracy)
    return timed.groupBy(sponsor_class()).agg(
        F.count("*").alias("studies"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def sponsor_class() -> Column:
    """Return the lead sponsor class, coalescing null to UNKNOWN."""
    return F.coalesce("lead_sponsor_class", F.lit(UNKNOWN)).alias("sponsor_class")


def summary_aggregates(study_count: Column) -> list[Column]:
    """Build the summary's aggregate expressions, weighting each row by `study_count`."""
    days = F.col("duration_days")
    return [
        total(study_count).alias("total_studies"),
        rounded_ratio(F.sum(days * study_count), F.sum(study_count)).alias(
            "avg_duration_days"
        ),
        F.percentile(days, 0.5, study_count).alias("median_duration_days"),
        F.min(days).alias("min_duration_days"),
        F.max(days).alias("max_duration_days"),
    ]


def _mean_duration_by_group(timed: DataFrame, group_key: Column) -> DataFrame:
    return timed.groupBy(group_key).agg(
        F.count("*").alias("studies"),
        rounded_mean("duration_days").alias("avg_duration_days"),
    )
