"""Streaming aggregates over the landing area and the request log.

No watermarks are used, because files can land weeks late and must still be counted. Each aggregate
gives the same result regardless of input order, batch boundaries and duplicate delivery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.operators.frames import get_latest_by_key
from studydock.records.flatten import mapped
from studydock.records.lines import (
    KEYLESS,
    MALFORMED,
    LINE_KEY,
    RECORD,
    classify_lines,
    is_kind,
    records,
)
from studydock.reports.requests import decode
from studydock.schemas import Table
from studydock.streaming.runner import bitmap_mask, bitmap_block
from studydock.streaming.totals import StreamingTotals


def _current_statuses(lines: DataFrame) -> DataFrame:
    versions = records(lines).select(
        "nct_id", "landed_at", *LINE_KEY, mapped("overall_status")
    )
    return get_latest_by_key(versions, ["nct_id"], ["landed_at", *LINE_KEY]).select(
        "nct_id", "overall_status"
    )


def _status_counts(studies: DataFrame) -> DataFrame:
    return studies.selectExpr("overall_status AS label", "1L AS value")


def _hourly_line_bitmaps(lines: DataFrame) -> DataFrame:
    """Build line bitmaps per file and hour. A row with a null block represents the file itself."""

    def bitmap_where(condition: Column) -> Column:
        is_counted = F.col("block").isNotNull() & condition
        return F.bit_or(F.when(is_counted, bitmap_mask("line_no")).otherwise(0))

    return (
        classify_lines(lines)
        .withColumn("block", F.explode(F.array(bitmap_block("line_no"), F.lit(None))))
        .groupBy(
            F.window("landed_at", "1 hour")["start"].alias("hour_start"),
            "s3_key",
            "block",
        )
        .agg(
            bitmap_where(F.lit(True)).alias("line_bits"),
            bitmap_where(is_kind(RECORD)).alias("record_bits"),
            bitmap_where(is_kind(MALFORMED, KEYLESS)).alias("rejected_bits"),
        )
    )


def _hourly_counts(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr(
        "hour_start",
        "int(block IS NULL) AS files",
        "bit_count(line_bits) AS lines",
        "bit_count(record_bits) AS records",
        "bit_count(rejected_bits) AS rejected",
    )


def _daily_request_bitmaps(requests: DataFrame) -> DataFrame:
    """Build request ID bitmaps per UTC day and report name."""
    return (
        decode(requests)
        .filter(F.col("outcome") != "preflight")
        .groupBy(
            F.window("received_at", "1 day")["start"].alias("day"),
            "query_name",
            bitmap_block("request_id").alias("block"),
        )
        .agg(F.bit_or(bitmap_mask("request_id")).alias("call_bits"))
    )


def _weekly_counts(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        F.window("day", "7 days", "1 day")["start"].alias("window_start"),
        "query_name",
        F.bit_count("call_bits").alias("requests"),
    )


# Study counts by current status, taken from each study's most recently landed record.
STATUS_BREAKDOWN = StreamingTotals(
    Table(
        "current_statuses",
        {"nct_id": "string", "overall_status": "string"},
        sort=("nct_id",),
    ),
    Table("status_counts", {"label": "string", "value": "bigint"}, key=("label",)),
    _current_statuses,
    _status_counts,
)

# File, line, record and reject counts per UTC landing hour.
LANDING_HEALTH = StreamingTotals(
    Table(
        "landed_lines",
        {
            "hour_start": "timestamp",
            "s3_key": "string",
            "block": "int",
            "line_bits": "bigint",
            "record_bits": "bigint",
            "rejected_bits": "bigint",
        },
        key=("s3_key", "hour_start", "block"),
        sort=("s3_key",),
    ),
    Table(
        "hours",
        {
            "hour_start": "timestamp",
            "files": "bigint",
            "lines": "bigint",
            "records": "bigint",
            "rejected": "bigint",
        },
        key=("hour_start",),
    ),
    _hourly_line_bitmaps,
    _hourly_counts,
)

# Request counts per report name in sliding seven-day windows starting at each UTC midnight.
REPORT_USAGE = StreamingTotals(
    Table(
        "daily_calls",
        {
            "day": "timestamp",
            "query_name": "string",
            "block": "bigint",
            "call_bits": "bigint",
        },
        key=("block", "day", "query_name"),
        sort=("block",),
    ),
    Table(
        "weeks",
        {"window_start": "timestamp", "query_name": "string", "requests": "bigint"},
        key=("window_start", "query_name"),
    ),
    _daily_request_bitmaps,
    _weekly_counts,
)
