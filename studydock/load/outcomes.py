"""Per-file load outcomes and the reports built from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock.functions.keys import parse_run_id
from studydock.functions.numbers import total
from studydock.operators.frames import union_with_label

COMMITTED = "committed"
KNOWN = "known"
EMPTY = "empty"
ROLLED_BACK = "rolled_back"
NOT_DATA = "not_data"

SKIP_REASONS = {
    KNOWN: "Already processed",
    EMPTY: "Empty file",
    ROLLED_BACK: "Breaks a constraint",
    NOT_DATA: "Not an NDJSON file",
}


def get_file_outcomes(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the `outcome` and counts for each file in `files` (s3_key, known).

    Counts are null for files that were already loaded. A file is rolled back only if `counts`
    comes from strict validation and flags it as `broken`.
    """
    has_violations = F.col("broken") if "broken" in counts.columns else F.lit(False)
    outcome = (
        F.when(F.col("known"), KNOWN)
        .when(has_violations, ROLLED_BACK)
        .when(F.col("has_json"), COMMITTED)
        .otherwise(EMPTY)
    )
    joined = files.join(counts, "s3_key", "left").withColumn("outcome", outcome)
    return joined.drop("known", "has_json", "broken")


def not_data(spark: SparkSession, key: str) -> DataFrame:
    """Return a single NOT_DATA outcome row for a key that is not a data file."""
    schema = "s3_key string, records bigint, rejected bigint, outcome string"
    return spark.createDataFrame([(key, None, None, NOT_DATA)], schema)


def build_file_report(outcomes: DataFrame) -> DataFrame:
    """Report each file as 'ok' with its record count, or 'skipped' with the reason."""
    is_committed = F.col("outcome") == COMMITTED
    reasons = (
        F.when(F.col("outcome") == code, reason)
        for code, reason in SKIP_REASONS.items()
    )
    return outcomes.select(
        "s3_key",
        F.when(is_committed, "ok").otherwise("skipped").alias("status"),
        F.coalesce(*reasons).alias("reason"),
        F.when(is_committed, F.col("records").cast("int")).alias("studies_upserted"),
    )


def totals() -> list[Column]:
    """Return aggregate expressions over outcomes. Empty files count as both processed and empty."""
    outcome = F.col("outcome")
    return [
        F.count_if(outcome != KNOWN).alias("files_processed"),
        F.count_if(outcome == KNOWN).alias("files_skipped"),
        F.count_if(outcome == EMPTY).alias("files_empty"),
        total(F.when(outcome == COMMITTED, F.col("records"))).alias("studies_upserted"),
    ]


def build_run_report(outcomes: DataFrame) -> DataFrame:
    """Return per-run totals and a grand total row (level 'all'), even if there are no files."""
    per_run = outcomes.groupBy(parse_run_id().alias("run_id")).agg(*totals())
    overall = outcomes.agg(F.lit(None).cast("string").alias("run_id"), *totals())
    return union_with_label("level", {"run": per_run, "all": overall})
