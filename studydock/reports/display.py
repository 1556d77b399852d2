"""Format the two dashboard tables for display.

The inputs are small top-N results, so unpartitioned windows are safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydock.functions.numbers import rounded_ratio
from studydock.functions.text import null_if_empty
from studydock.reports.overview import UNKNOWN

STUDY_URL = "https://registry.example/study/"
TITLE_LENGTH = 70
PLACEHOLDER = "\N{EM DASH}"
ELLIPSIS = "\N{HORIZONTAL ELLIPSIS}"


def format_recent_table(
    recent_studies: DataFrame, study_url: str = STUDY_URL
) -> DataFrame:
    """Format `overview.recent_studies` with ranks, links, truncated titles and nulls filled."""
    title = F.col("brief_title")
    truncated = F.concat(F.substring(title, 1, TITLE_LENGTH), F.lit(ELLIPSIS))
    status = F.coalesce(null_if_empty("overall_status"), F.lit(UNKNOWN))
    window = Window.orderBy(F.desc("start_date"), "nct_id")
    return recent_studies.withColumn("place", F.row_number().over(window)).select(
        "nct_id",
        "place",
        F.concat(F.lit(study_url), "nct_id").alias("link"),
        _text_or_placeholder(
            F.when(F.length(title) > TITLE_LENGTH, truncated).otherwise(title)
        ).alias("title"),
        F.translate(status, "_", " ").alias("status"),
        "start_date",
        _text_or_placeholder("lead_sponsor_name").alias("sponsor"),
        _text_or_placeholder("lead_sponsor_class").alias("sponsor_class"),
        _text_or_placeholder(F.col("enrollment_count").cast("string")).alias(
            "enrollment"
        ),
    )


def format_longest_table(longest_studies: DataFrame) -> DataFrame:
    """Format `durations.longest` with ranks, labels and duration as a percentage of the maximum."""
    window = Window.orderBy(F.desc("duration_days"), "nct_id")
    days = F.col("duration_days").cast("bigint")
    num_countries = F.col("num_countries")
    percent = rounded_ratio(100 * days, F.max(days).over(window))
    return longest_studies.select(
        "nct_id",
        F.row_number().over(window).alias("place"),
        _text_or_placeholder("brief_title").alias("title"),
        _text_or_placeholder("lead_sponsor_name").alias("sponsor"),
        "duration_days",
        F.coalesce(percent, F.lit(0)).alias("percent_of_longest"),
        F.concat_ws(" ", num_countries, F.when(num_countries > 1, "countries")).alias(
            "countries"
        ),
        F.when(F.col("healthy_volunteers"), "Yes").otherwise("No").alias("healthy"),
    )


def _text_or_placeholder(text: Column | str) -> Column:
    return F.coalesce(null_if_empty(text), F.lit(PLACEHOLDER))
