"""Parse and stage a load's input lines once for reuse by all downstream steps."""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.functions.keys import parse_page_num, parse_run_id
from studydock.operators.frames import get_latest_by_key
from studydock.records.flatten import NESTED_COLUMNS, mapped
from studydock.records.lines import (
    KEYLESS,
    MALFORMED,
    LINE_KEY,
    RECORD,
    classify_lines,
    is_kind,
)
from studydock.sources.scratch import Scratch


class DedupOrder(Enum):
    """Sort order for deduplicating a study's records within a load. The last record is kept.

    KEY sorts by file key (lexicographically), then by line. PAGE sorts by run and page number
    first, and ARRIVAL by landing time first.
    """

    KEY = auto()
    PAGE = auto()
    ARRIVAL = auto()

    def columns(self) -> list[Column]:
        key_cols = [F.col(name) for name in LINE_KEY]
        if self is DedupOrder.PAGE:
            return [parse_run_id(), parse_page_num(), *key_cols]
        return (
            [F.col("landed_at"), *key_cols] if self is DedupOrder.ARRIVAL else key_cols
        )


@dataclass(frozen=True)
class StagedBatch:
    """Each distinct line's key and kind (`lines`) and deduplicated nested studies (`studies`)."""

    lines: DataFrame
    studies: DataFrame


def stage(lines: DataFrame, order: DedupOrder, scratch: Scratch) -> StagedBatch:
    """Deduplicate lines and select each study's latest record in one scan and one shuffle.

    Every line is grouped by its line key, without its payload, and every record also by study ID.
    Records are projected to columns first, so unused fields are not shuffled.
    """
    is_study = F.col("is_study")
    study_flags = F.when(is_kind(RECORD), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    keyed_rows = (
        classify_lines(lines)
        .withColumn("is_study", F.explode(study_flags))
        .withColumn("record", F.when(is_study, F.col("record")))
        .select(
            F.when(~is_study, F.struct(*LINE_KEY)).alias("place"),
            F.when(is_study, F.col("nct_id")).alias("nct_id"),
            *LINE_KEY,
            "landed_at",
            "kind",
            *map(mapped, NESTED_COLUMNS),
        )
    )
    deduplicated = get_latest_by_key(keyed_rows, ["place", "nct_id"], order.columns())
    staged = scratch.materialize(deduplicated.drop("place"))
    return StagedBatch(
        lines=staged.filter(F.col("nct_id").isNull()).select(*LINE_KEY, "kind"),
        studies=staged.filter(F.col("nct_id").isNotNull()).drop("kind"),
    )


def get_line_kinds(lines: DataFrame) -> DataFrame:
    """Compute only `StagedBatch.lines`, for jobs that count records without storing them."""
    return classify_lines(lines).select(*LINE_KEY, "kind").distinct()


def count_lines_by_file(line_kinds: DataFrame) -> DataFrame:
    """Count records and rejected lines per file, and flag whether any line is valid JSON."""
    return line_kinds.groupBy("s3_key").agg(
        F.count_if(is_kind(RECORD)).alias("records"),
        F.count_if(is_kind(MALFORMED, KEYLESS)).alias("rejected"),
        F.bool_or(is_kind(RECORD, KEYLESS)).alias("has_json"),
    )
