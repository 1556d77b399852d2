"""Classify landing file lines as valid records or rejects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.functions.json import with_json
from studydock.functions.keys import is_data_file
from studydock.functions.text import strip
from studydock.records.schema import STUDY_FIELDS

# Values of the `kind` column. A keyless line is any valid JSON value without a study ID.
BLANK = "blank"
MALFORMED = "malformed"
KEYLESS = "keyless"
RECORD = "record"

# Source file and line number, used to deduplicate rows and to order the versions of a study.
LINE_KEY = ("s3_key", "line_no")


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def trimmed_line() -> Column:
    """Strip leading and trailing whitespace from `line`.

    Trimming scans the whole string, so it is skipped for lines that start and end with braces.
    """
    line = F.col("line")
    return F.when(line.startswith("{") & line.endswith("}"), line).otherwise(
        strip(line)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return data file lines with their `kind`, parsed `record` and `nct_id`.

    Duplicate rows are kept because deduplication is cheaper after the raw text is dropped.
    """
    text = trimmed_line()
    parsed = with_json(lines.filter(is_data_file()), text, "record")
    kind = (
        F.when(F.col("nct_id").isNotNull(), RECORD)
        .when(F.col("record").isNotNull(), KEYLESS)
        .when(text == "", BLANK)
        .otherwise(MALFORMED)
    )
    return parsed.withColumn("nct_id", F.expr(STUDY_FIELDS["nct_id"])).withColumn(
        "kind", kind
    )


def records(lines: DataFrame) -> DataFrame:
    """Classify lines and keep the valid records, which are those with an `nct_id`."""
    return classify_lines(lines).filter(F.col("nct_id").isNotNull())


def summarize_files(lines: DataFrame) -> DataFrame:
    """Count the lines of each kind and the distinct studies per data file."""
    distinct_lines = (
        classify_lines(lines).select(*LINE_KEY, "kind", "nct_id").distinct()
    )
    return distinct_lines.groupBy("s3_key").agg(
        F.count("*").alias("lines"),
        F.count_if(is_kind(BLANK)).alias("blank"),
        F.count_if(is_kind(MALFORMED)).alias("malformed"),
        F.count_if(is_kind(KEYLESS)).alias("keyless"),
        F.count_if(is_kind(RECORD)).alias("records"),
        F.count_distinct("nct_id").alias("studies"),
    )


def reject_reason() -> Column:
    """Return the rejection reason for a malformed or keyless line."""
    return F.when(is_kind(MALFORMED), "malformed_json").otherwise("missing_key")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the line key, reason and raw text of each line that a load skips with a warning."""
    rejected = classify_lines(lines).filter(is_kind(MALFORMED, KEYLESS))
    return rejected.select(
        *LINE_KEY, reject_reason().alias("reason"), "line"
    ).distinct()
