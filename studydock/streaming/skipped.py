"""Emit a warning for every line and file that a streaming load skips.

Warnings are logged as input arrives and saved to a table whose final contents are the same
regardless of input order, batch boundaries and duplicate delivery.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studydock.load import ledger
from studydock.load.staging import get_line_kinds
from studydock.records.lines import (
    KEYLESS,
    MALFORMED,
    LINE_KEY,
    RECORD,
    is_kind,
    reject_reason,
)
from studydock.schemas import LOAD_WARNINGS
from studydock.sources.scratch import Scratch
from studydock.sources.tables import TableProvider
from studydock.store.versioned import Store
from studydock.streaming import runner

log = logging.getLogger(__name__)

# Per-batch limit on logged warnings. Beyond it only the total is logged; the table has them all.
MAX_LOGGED_WARNINGS = 20


def start(
    lines: DataFrame, loaded: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a warnings-only query over landed lines, ignoring files in the `loaded` ledger."""
    store.create()
    return runner.start(lines, store, partial(_process_batch, store, loaded), interval)


def read(tables: TableProvider) -> DataFrame:
    """Return the active warnings: 'malformed_json', 'missing_key' and 'empty_file' (at line 0)."""
    return (
        tables.read(LOAD_WARNINGS.name)
        .filter("warning IS NOT NULL")
        .fillna(0, ["line_no"])
    )


def log_batch_warnings(
    tables: TableProvider,
    line_kinds: DataFrame,
    in_batch_range: Column,
    scratch: Scratch,
) -> DataFrame:
    """Log warnings for a batch's `get_line_kinds` output and return its warnings table rows."""
    non_empty_files = tables.read(LOAD_WARNINGS.name).filter(
        F.isnull("warning") & in_batch_range
    )
    is_empty = ~F.bool_or(is_kind(RECORD, KEYLESS))
    file_warnings = line_kinds.groupBy("s3_key").agg(
        F.when(is_empty, "empty_file").alias("warning")
    )
    line_warnings = line_kinds.filter(is_kind(MALFORMED, KEYLESS)).select(
        *LINE_KEY, reject_reason().alias("warning")
    )
    updates = scratch.materialize(
        line_warnings.unionByName(
            file_warnings.join(non_empty_files, "s3_key", "left_anti"),
            allowMissingColumns=True,
        )
    )
    active_warnings = updates.filter("warning IS NOT NULL")
    first_warnings = active_warnings.orderBy(*LINE_KEY).take(MAX_LOGGED_WARNINGS + 1)
    for key, line_no, warning in first_warnings[:MAX_LOGGED_WARNINGS]:
        log.warning(
            "Skipping %s: %s.", key if line_no is None else f"{key}:{line_no}", warning
        )
    if len(first_warnings) > MAX_LOGGED_WARNINGS:
        log.warning(
            "The table %s has all %d warnings of this batch.",
            LOAD_WARNINGS.name,
            active_warnings.count(),
        )
    return updates


def _process_batch(
    store: Store, loaded: DataFrame, lines: DataFrame, scratch: Scratch
) -> None:
    snapshot = store.snapshot()
    pending, in_batch_range = ledger.filter_pending_batch(lines, loaded, scratch)
    warnings = log_batch_warnings(
        snapshot, scratch.materialize(get_line_kinds(pending)), in_batch_range, scratch
    )
    snapshot.upsert({LOAD_WARNINGS.name: warnings}).commit()
