"""Compute the diff between two store snapshots."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.operators.frames import union_with_label, union
from studydock.schemas import DATA_TABLES, STUDIES, Table
from studydock.sources.scratch import Scratch, materialize
from studydock.sources.tables import TableProvider
from studydock.store.versioned import Snapshot

_IGNORED_COLUMNS = ("nct_id", "created_at", "updated_at")
_TABLE_STUDY_KEY = ["table_name", "nct_id"]


def diff_snapshots(old: TableProvider, new: TableProvider) -> DataFrame:
    """Return the added, removed and changed studies and child rows, with values cast to strings.

    Each study produces one row listing its changed columns. Child rows have no primary key, so
    they are compared as multisets: `copies` is the number of identical rows added or removed.
    Load timestamps are ignored, so rows that were reloaded unchanged are not reported.
    """
    with Scratch(old.read(STUDIES.name).sparkSession) as scratch:
        candidates = union(_get_candidate_rows(old, new, scratch)).filter(
            F.col("nct_id").isNotNull()
        )
        net_counts = candidates.groupBy(*_TABLE_STUDY_KEY, "values").agg(
            F.sum("sign").alias("surplus")
        )
        return materialize(_format_diff(net_counts.filter("surplus != 0")))


def _get_candidate_rows(
    old: TableProvider, new: TableProvider, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield the signed rows that may differ between the snapshots; all others would cancel out."""
    is_versioned = isinstance(old, Snapshot) and isinstance(new, Snapshot)
    incremental_tables = [
        table
        for table in DATA_TABLES
        if is_versioned and old.shared_segments(table.name, new)
    ]
    if incremental_tables:
        yield _signed_rows(
            partial(old.read_unshared, other=new), incremental_tables, -1
        )
        yield _signed_rows(partial(new.read_unshared, other=old), incremental_tables, 1)
    if rewritten_tables := [
        table for table in DATA_TABLES if table not in incremental_tables
    ]:
        rows = union(
            [
                _signed_rows(old.read, rewritten_tables, -1),
                _signed_rows(new.read, rewritten_tables, 1),
            ]
        )
        # Use checksums to find the few studies that differ, so only their values are shuffled.
        checksum = F.sum(
            F.col("sign") * F.xxhash64(F.to_json("values")).cast("decimal(20)")
        )
        changed_keys = (
            rows.groupBy(*_TABLE_STUDY_KEY)
            .agg(checksum.alias("checksum"))
            .filter("checksum != 0")
        )
        yield rows.join(
            scratch.materialize(changed_keys), _TABLE_STUDY_KEY, "left_semi"
        )


def _format_diff(deltas: DataFrame) -> DataFrame:
    """Build the diff rows from each value array's `surplus` (new count minus old count)."""
    changes = deltas.select(
        *_TABLE_STUDY_KEY,
        F.abs("surplus").alias("copies"),
        F.when(F.col("surplus") < 0, F.col("values")).alias("old_values"),
        F.when(F.col("surplus") > 0, F.col("values")).alias("new_values"),
    )
    is_study = F.col("table_name") == STUDIES.name
    agg_exprs = (
        F.max(name).alias(name) for name in ("copies", "old_values", "new_values")
    )
    study_changes = changes.filter(is_study).groupBy(*_TABLE_STUDY_KEY).agg(*agg_exprs)
    change_type = (
        F.when(F.isnull("old_values"), "added")
        .when(F.isnull("new_values"), "removed")
        .otherwise("changed")
    )
    changed_columns = F.when(change_type == "changed", _changed_columns()).otherwise(
        F.array()
    )
    return study_changes.unionByName(changes.filter(~is_study)).select(
        *_TABLE_STUDY_KEY,
        change_type.alias("change"),
        "copies",
        changed_columns.alias("changed_columns"),
        "old_values",
        "new_values",
    )


def _compared_columns(table: Table) -> list[str]:
    return [name for name in table.columns if name not in _IGNORED_COLUMNS]


def _signed_rows(
    read_table: Callable[[str], DataFrame], tables: Sequence[Table], sign: int
) -> DataFrame:
    def read_as_strings(table: Table) -> DataFrame:
        values = ", ".join(f"string(`{name}`)" for name in _compared_columns(table))
        return read_table(table.name).selectExpr("nct_id", f"array({values}) AS values")

    rows = union_with_label(
        "table_name", {table.name: read_as_strings(table) for table in tables}
    )
    return rows.withColumn("sign", F.lit(sign))


def _changed_columns() -> Column:
    def is_changed(_name: Column, index: Column) -> Column:
        return ~F.get("old_values", index).eqNullSafe(F.get("new_values", index))

    return F.filter(F.lit(_compared_columns(STUDIES)), is_changed)
