"""Overview reports: counts and top-N rankings across all studies, regardless of status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.functions.numbers import bucket

UNKNOWN = "UNKNOWN"
CHARTED_YEARS = (1990, 2030)
TOP_LABELS = 15
RECENT_STUDIES = 25

HEADLINE_STATUSES = (
    "COMPLETED",
    "RECRUITING",
    "ACTIVE_NOT_RECRUITING",
    "NOT_YET_RECRUITING",
    "TERMINATED",
)

# Maps each headline metric to the boolean column it counts.
HEADLINE_FLAGS = {
    "fda_regulated_drug": "is_fda_regulated_drug",
    "has_results": "has_results",
    "healthy_volunteers": "healthy_volunteers",
}

# Maps each enrollment bucket to its exclusive upper bound.
ENROLLMENT_BUCKETS = {
    "< 10": 10,
    "10-49": 50,
    "50-99": 100,
    "100-249": 250,
    "250-499": 500,
    "500-999": 1000,
    "1000+": None,
}


def summary_stats(studies: DataFrame) -> DataFrame:
    """Return one row of headline counts. For empty input, the total is 0 and the rest are null."""
    conditions = {
        status.lower(): F.col("overall_status") == status
        for status in HEADLINE_STATUSES
    }
    conditions |= {name: F.col(flag) for name, flag in HEADLINE_FLAGS.items()}
    counts = (
        F.sum(F.when(cond, 1).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    return studies.agg(F.count("*").alias("total_studies"), *counts)


def status_breakdown(studies: DataFrame) -> DataFrame:
    """Count studies by status, treating null as a separate group."""
    return _sort_by_count_desc(_count_by_label(studies, "overall_status"))


def studies_by_year(studies: DataFrame) -> DataFrame:
    """Count studies by start year within `CHARTED_YEARS`."""
    in_range = studies.filter(in_years("start_date", *CHARTED_YEARS))
    return in_range.groupBy(F.year("start_date").alias("year")).count().orderBy("year")


def sponsor_class(studies: DataFrame) -> DataFrame:
    """Count studies by lead sponsor class. Null is labelled UNKNOWN but remains a separate row."""
    return _sort_by_count_desc(
        _count_by_label(studies, "lead_sponsor_class").fillna(UNKNOWN)
    )


def top_conditions(conditions: DataFrame, limit: int = TOP_LABELS) -> DataFrame:
    """Return the top condition names by row count."""
    return _sort_by_count_desc(_count_by_label(conditions, "condition_name")).limit(
        limit
    )


def top_countries(locations: DataFrame, limit: int = TOP_LABELS) -> DataFrame:
    """Return the top countries by distinct study count."""
    return _sort_by_count_desc(
        _count_by_label(study_countries(locations), "country")
    ).limit(limit)


def fda_regulated(studies: DataFrame) -> DataFrame:
    """Count studies with and without an FDA-regulated drug, excluding null flags."""
    flag = "is_fda_regulated_drug"
    label = F.when(F.col("label"), "FDA Regulated").otherwise("Not FDA Regulated")
    counts = _count_by_label(studies.filter(F.col(flag).isNotNull()), flag)
    return _sort_by_count_desc(counts.withColumn("label", label))


def intervention_types(interventions: DataFrame) -> DataFrame:
    """Count interventions by type. Null is labelled UNKNOWN but remains a separate row."""
    return _sort_by_count_desc(
        _count_by_label(interventions, "intervention_type").fillna(UNKNOWN)
    )


def recent_studies(studies: DataFrame, limit: int = RECENT_STUDIES) -> DataFrame:
    """Return the studies with the latest start dates, including future dates."""
    with_start_date = studies.filter(F.col("start_date").isNotNull())
    return (
        with_start_date.orderBy(F.desc("start_date"), "nct_id")
        .limit(limit)
        .select(
            "nct_id",
            "brief_title",
            "overall_status",
            F.col("start_date").cast("string"),
            "lead_sponsor_name",
            "lead_sponsor_class",
            "enrollment_count",
        )
    )


def enrollment_distribution(studies: DataFrame) -> DataFrame:
    """Count studies by enrollment bucket, in ascending order of enrollment."""
    count = F.col("enrollment_count")
    return (
        studies.filter(count.isNotNull())
        .groupBy(bucket(count, ENROLLMENT_BUCKETS).alias("label"))
        .agg(F.count("*").alias("value"), F.min(count).alias("smallest"))
        .orderBy("smallest")
        .drop("smallest")
    )


def countries_completed(studies: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the countries with at least one site in a completed study."""
    completed = studies.filter(F.col("overall_status") == "COMPLETED")
    countries = study_countries(locations).join(completed.select("nct_id"), "nct_id")
    return countries.select(F.col("country").alias("label")).distinct().orderBy("label")


def study_countries(locations: DataFrame) -> DataFrame:
    """Return the distinct (nct_id, country) pairs, excluding null countries.

    Use an inner join on the result: Spark would push a semi-join below the deduplication and
    shuffle every site of a very large study to one task.
    """
    return (
        locations.filter(F.col("country").isNotNull())
        .select("nct_id", "country")
        .distinct()
    )


def in_years(date_col: str, first: int, last: int) -> Column:
    """Build an inclusive year filter as a date range, allowing Parquet predicate pushdown."""
    start = F.make_date(*map(F.lit, (first, 1, 1)))
    end = F.make_date(*map(F.lit, (last, 12, 31)))
    return F.col(date_col).between(start, end)


def _count_by_label(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("label")).agg(F.count("*").alias("value"))


def _sort_by_count_desc(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.desc("value"), "label")
