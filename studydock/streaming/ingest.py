"""Stream landed files into the study store.

The record with the latest landing time wins regardless of delivery order: a batch overwrites a
study only if its record is newer than the stored one. A file's lines may span batches or be
redelivered, so its ledger count is computed from bitmaps of all its records seen so far.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studydock.load import ledger
from studydock.load.staging import DedupOrder, stage
from studydock.operators.frames import key_range_predicate
from studydock.records.lines import KEYLESS, RECORD, is_kind
from studydock.schemas import LEDGER, LOAD_WARNINGS, STREAMED_LINES, STUDY_SOURCES
from studydock.sources.scratch import Scratch
from studydock.store.studies import upgrade_store, upsert_studies
from studydock.store.versioned import Store
from studydock.streaming import runner, skipped


def start(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query that loads landed lines into an existing store."""
    upgrade_store(store)
    return runner.start(lines, store, partial(ingest_batch, store), interval)


def ingest_batch(store: Store, lines: DataFrame, scratch: Scratch) -> None:
    """Atomically commit a micro-batch's studies, child rows, ledger entries and warnings.

    Reads of existing data are pruned to the batch's range of file and study keys.
    """
    snapshot = store.snapshot()
    now = datetime.now(UTC)
    stored_bitmaps = snapshot.read(STREAMED_LINES.name)
    # Files that the stream itself added to the ledger may still receive more lines.
    completed_files = snapshot.read(LEDGER.name).join(
        stored_bitmaps, "s3_key", "left_anti"
    )
    pending, in_batch_range = ledger.filter_pending_batch(
        lines, completed_files, scratch
    )
    staged = stage(pending, DedupOrder.ARRIVAL, scratch)
    if staged.lines.isEmpty():
        return

    warnings = skipped.log_batch_warnings(
        snapshot, staged.lines, in_batch_range, scratch
    )
    newer_studies = scratch.materialize(
        _filter_newer_studies(staged.studies, snapshot.read(STUDY_SOURCES.name))
    )
    bitmaps = _merge_record_bitmaps(
        staged.lines.filter(is_kind(RECORD, KEYLESS)),
        stored_bitmaps.filter(in_batch_range),
    )
    record_counts = bitmaps.groupBy("s3_key").agg(
        F.sum(F.bit_count("record_bits")).alias("records")
    )
    draft = upsert_studies(snapshot, newer_studies, now)
    ledger_entries = ledger.entries(record_counts, now)
    draft.upsert(
        {
            STREAMED_LINES.name: bitmaps,
            LOAD_WARNINGS.name: warnings,
            LEDGER.name: ledger_entries,
        }
    ).commit()


def _filter_newer_studies(studies: DataFrame, sources: DataFrame) -> DataFrame:
    """Return studies that are new or whose record landed after the stored one."""
    arrival = F.struct(*DedupOrder.ARRIVAL.columns())
    sources_in_range = sources.filter(key_range_predicate(studies, "nct_id"))
    stored = sources_in_range.join(studies, "nct_id", "left_semi").select(
        "nct_id", arrival.alias("stored")
    )
    is_newer = F.col("stored").isNull() | (arrival > F.col("stored"))
    return studies.join(stored, "nct_id", "left").filter(is_newer).drop("stored")


def _merge_record_bitmaps(lines: DataFrame, stored_bitmaps: DataFrame) -> DataFrame:
    """Return all bitmap blocks of the files in this batch, with the batch's records merged in."""
    record_mask = (
        F.when(is_kind(RECORD), runner.bitmap_mask("line_no"))
        .otherwise(0)
        .alias("record_bits")
    )
    existing = stored_bitmaps.join(
        lines.select("s3_key").distinct(), "s3_key", "left_semi"
    )
    bitmaps = lines.select(
        "s3_key", runner.bitmap_block("line_no").alias("block"), record_mask
    ).union(existing)
    return bitmaps.groupBy(*STREAMED_LINES.key).agg(
        F.bit_or("record_bits").alias("record_bits")
    )
