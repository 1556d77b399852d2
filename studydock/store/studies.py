"""The study store: studies, their eight child tables and the load ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock import schemas
from studydock.records.flatten import explode_child_rows
from studydock.schemas import (
    CHILD_TABLES,
    DATA_TABLES,
    STORE_TABLES,
    STUDIES,
    STUDY_SOURCES,
)
from studydock.sources.filesystem import Folder
from studydock.sources.scratch import Scratch
from studydock.sources.tables import Dataset, TableProvider
from studydock.store.versioned import Segment, Snapshot, Store

_PER_STUDY_TABLES = [table.name for table in (*DATA_TABLES, STUDY_SOURCES)]


def open_store(spark: SparkSession, path: str) -> Store:
    """Return a handle to the study store at the path, whether or not it exists yet."""
    return Store(spark, path, (*STORE_TABLES, *schemas.METADATA_TABLES))


def create_store(
    spark: SparkSession, path: str, source: TableProvider | None = None
) -> Store:
    """Create any missing tables, either empty or copied from `source`. Idempotent."""
    store = open_store(spark, path)
    store.create(
        {table.name: source.read(table.name) for table in STORE_TABLES}
        if source
        else None
    )
    return store


def upgrade_store(store: Store) -> Snapshot:
    """Add any missing tables to an existing store and return its latest snapshot."""
    snapshot = store.snapshot()
    return store.create() if store.tables.keys() - snapshot.segments else snapshot


def attach_store(dataset: Dataset, path: str | None = None) -> Store:
    """Create a store that references exported tables in place, without copying or modifying them.

    If no path is given, the store writes to a new directory under the shared checkpoint directory.
    """
    spark = dataset.spark

    def build_external_segment(name: str) -> Segment:
        branch = schemas.MESH_BRANCHES.get(name)
        filters = {"branch": branch} if branch else None
        return Segment(Folder(spark, dataset.path(name)).uri, only=filters)

    store = open_store(spark, path or Scratch(spark).path("store"))
    store.create(
        {table.name: build_external_segment(table.name) for table in STORE_TABLES}
    )
    return store


def build_study_rows(
    incoming: DataFrame, existing: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Convert incoming studies to `studies` rows, with `action` set to 'inserted' or 'updated'.

    An existing study keeps its created_at, even if it is null.
    """
    # The semi-join lets a small load look up its studies without shuffling the whole table.
    matched = existing.join(incoming.select("nct_id"), "nct_id", "left_semi").select(
        "nct_id", "created_at", F.lit("updated").alias("action")
    )
    is_new = F.col("action").isNull()
    with_audit_columns = incoming.join(matched, "nct_id", "left").withColumns(
        {
            "created_at": F.when(is_new, F.lit(loaded_at)).otherwise(
                F.col("created_at")
            ),
            "updated_at": F.lit(loaded_at),
            "action": F.coalesce("action", F.lit("inserted")),
        }
    )
    return with_audit_columns.select(*STUDIES.columns, "action")


def upsert_studies(
    snapshot: Snapshot, incoming: DataFrame, loaded_at: datetime
) -> Snapshot:
    """Upsert nested studies, replacing all their child rows, and return an uncommitted snapshot."""
    rows_by_table = {
        STUDIES.name: build_study_rows(
            incoming, snapshot.read(STUDIES.name), loaded_at
        ),
        STUDY_SOURCES.name: incoming,
        **{table.name: explode_child_rows(incoming, table) for table in CHILD_TABLES},
    }
    return snapshot.upsert(rows_by_table, keys=incoming.select("nct_id"))


def get_withdrawn_studies(tables: TableProvider) -> DataFrame:
    """Return the studies that were withdrawn before they started."""
    return tables.read(STUDIES.name).filter(F.col("overall_status") == "WITHDRAWN")


def delete_studies(snapshot: Snapshot, nct_ids: DataFrame) -> Snapshot:
    """Delete studies and their child rows, ignoring unknown ids; return an uncommitted snapshot."""
    matched = snapshot.read(STUDIES.name).join(
        nct_ids.select("nct_id"), "nct_id", "left_semi"
    )
    return snapshot.delete(_PER_STUDY_TABLES, matched.select("nct_id"))


def restore_studies(
    snapshot: Snapshot, earlier: Snapshot, nct_ids: DataFrame
) -> Snapshot:
    """Return an uncommitted snapshot with the given studies rolled back to `earlier`.

    Any of them that did not exist in `earlier` are deleted.
    """
    keys = nct_ids.select("nct_id")
    rows_by_table = {
        name: earlier.read(name).join(keys, "nct_id", "left_semi")
        for name in _PER_STUDY_TABLES
    }
    return snapshot.upsert(rows_by_table, keys)
