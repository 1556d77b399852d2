"""Audit extraction runs for out-of-scope records and API call failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.extract import scope
from studydock.extract.pages import HTTP_OK, Extraction, entries
from studydock.functions.numbers import total
from studydock.records.flatten import mapped
from studydock.schemas import PHASES

HTTP_TOO_MANY_REQUESTS = 429


def audit_scope(extraction: Extraction) -> DataFrame:
    """Count fetched entries inside and outside the query scope, per run with an accepted page."""
    in_phase = F.array_contains(mapped(PHASES.name)["phase"], scope.PHASE)
    # Pre-aggregate by start year so only a few rows per run are joined to the year bounds.
    counts = (
        entries(extraction)
        .select("run_id", in_phase.alias("in_phase"), mapped("start_date"))
        .groupBy("run_id", "in_phase", F.trunc("start_date", "year").alias("start"))
        .count()
    )
    year_bounds = extraction.taken.filter(F.col("page_num") == 1).select(
        "run_id", scope.start_year_bound(F.col("start_year")).alias("start_year_bound")
    )
    in_year_range = scope.starts_in_scope(F.col("start"), F.col("start_year_bound"))

    def count_entries_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    return (
        year_bounds.join(counts, "run_id", "left")
        .groupBy("run_id", "start_year_bound")
        .agg(
            total("count").alias("entries"),
            count_entries_if(~F.col("in_phase")).alias("other_phase"),
            count_entries_if(~in_year_range).alias("before_bound"),
            count_entries_if(F.col("in_phase") & in_year_range).alias("in_scope"),
        )
    )


def summarize_call_health(extraction: Extraction) -> DataFrame:
    """Count each run's API calls by outcome, with two indicators of possibly missed records.

    `superseded` counts valid responses replaced by a later attempt. `broken_links` counts accepted
    pages whose request token differs from the next-page token in the previous page's response.
    """
    status = F.col("http_status")
    status_counts = extraction.calls.groupBy("run_id").agg(
        F.count("*").alias("calls"),
        F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        F.count_if(~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS)).alias("refused"),
        F.count_if(status.isNull()).alias("timed_out"),
    )
    page_counts = extraction.pages.groupBy("run_id").agg(
        F.sum("failed_attempts").alias("failed"),
        F.count("attempt").alias("answered_pages"),
    )
    expected_tokens = extraction.taken.selectExpr(
        "run_id", "page_num + 1 AS page_num", "next_token AS due"
    )
    token_pairs = extraction.taken.join(expected_tokens, ["run_id", "page_num"])
    mismatch_counts = (
        token_pairs.filter("page_token IS DISTINCT FROM due").groupBy("run_id").count()
    )
    return (
        status_counts.join(page_counts, "run_id")
        .join(mismatch_counts, "run_id", "left")
        .selectExpr(
            "run_id",
            "calls",
            "calls - failed AS answered",
            "throttled",
            "refused",
            "timed_out",
            "failed - throttled - refused - timed_out AS unreadable",
            "calls - failed - answered_pages AS superseded",
            "coalesce(count, 0) AS broken_links",
        )
    )
