"""The load ledger, which tracks which files have been loaded and which are pending."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.functions.keys import is_data_file, parse_page_num, parse_run_id
from studydock.operators.frames import key_range_predicate
from studydock.operators.ordering import with_row_number
from studydock.schemas import LEDGER
from studydock.sources.landing import Landing, LandingTable
from studydock.sources.scratch import Scratch
from studydock.store.versioned import Snapshot


def filter_pending(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose s3_key is a data file with no ledger entry."""
    return files.filter(is_data_file()).join(
        ledger.select("s3_key"), "s3_key", "left_anti"
    )


def read_pending_lines(
    landing: Landing, ledger: DataFrame, scratch: Scratch
) -> DataFrame:
    """Read the lines of all pending files. Only file keys, not contents, are joined to the ledger."""
    return landing.lines_of(
        scratch.materialize(filter_pending(landing.data_files(), ledger))
    )


def filter_pending_batch(
    lines: DataFrame, ledger: DataFrame, scratch: Scratch
) -> tuple[DataFrame, Column]:
    """Return a micro-batch's pending lines and the key range predicate that prunes the ledger scan."""
    files = scratch.materialize(LandingTable(lines).data_files())
    in_key_range = key_range_predicate(files, "s3_key")
    pending_files = scratch.materialize(
        filter_pending(files, ledger.filter(in_key_range))
    )
    return lines.join(pending_files, "s3_key", "left_semi"), in_key_range


def with_known_flag(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a `known` flag for files with a ledger entry, regardless of its count or timestamp."""
    entries = ledger.select("s3_key", F.lit(True).alias("known"))
    return files.join(entries, "s3_key", "left").fillna(False, ["known"])


def list_pending_files(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """List pending files with their run ID, page number, line count, landing time and load order."""
    files = lines.groupBy("s3_key").agg(
        parse_run_id().alias("run_id"),
        parse_page_num().alias("page_num"),
        F.count_distinct("line_no").alias("lines"),
        F.max("landed_at").alias("landed_at"),
    )
    return with_row_number(filter_pending(files, ledger), ["s3_key"], "load_order")


def entries(files: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build ledger rows from loaded files (s3_key, records)."""
    return files.select(
        "s3_key",
        F.col("records").alias("studies_upserted"),
        F.lit(loaded_at).alias("processed_at"),
    )


def mark_loaded(snapshot: Snapshot, files: DataFrame, loaded_at: datetime) -> Snapshot:
    """Upsert one ledger entry per file and return the uncommitted snapshot."""
    return snapshot.upsert({LEDGER.name: entries(files, loaded_at)})
