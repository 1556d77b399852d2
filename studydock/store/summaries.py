"""Summary views of a store snapshot, for validating and reporting the effects of a change."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.operators.frames import create_literal_df, union, with_row_counts
from studydock.schemas import STORE_TABLES, STUDIES, STUDY_SOURCES, Table
from studydock.sources.tables import TableProvider


def count_rows_by_table(
    table_names: Sequence[str], **measures: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per table, with a column per measure counting the rows its reader returns."""
    rows = union(
        read_table(name).selectExpr(
            f"'{name}' AS table_name", f"'{measure}' AS measure"
        )
        for measure, read_table in measures.items()
        for name in table_names
    )
    # Add a placeholder row with no measure so that empty tables still appear in the result.
    placeholders = create_literal_df(
        rows.sparkSession, rows.columns, [(name, "") for name in table_names]
    )
    counts = (
        F.count_if(F.col("measure") == measure).alias(measure) for measure in measures
    )
    return rows.unionByName(placeholders).groupBy("table_name").agg(*counts)


def count_store_rows(snapshot: TableProvider) -> DataFrame:
    """Return the row_count of each of the store's ten tables."""
    return count_rows_by_table(
        [table.name for table in STORE_TABLES], row_count=snapshot.read
    )


def with_source_key(snapshot: TableProvider) -> DataFrame:
    """Return studies with source_key: the file last loaded from, or null if seeded from an export."""
    sources = snapshot.read(STUDY_SOURCES.name).select(
        "nct_id", F.col("s3_key").alias("source_key")
    )
    return snapshot.read(STUDIES.name).join(sources, "nct_id", "left")


def with_action(upserted: DataFrame, before: TableProvider) -> DataFrame:
    """Add `action` to upserted studies: 'updated' if they already existed, otherwise 'inserted'."""
    existing = before.read(STUDIES.name).select(
        "nct_id", F.lit("updated").alias("action")
    )
    return upserted.join(existing, "nct_id", "left").fillna("inserted", ["action"])


def with_child_counts(
    studies: DataFrame, snapshot: TableProvider, *tables: Table
) -> DataFrame:
    """Add each study's row count per child table, as `phases`, `condition_terms` and so on."""
    child_dfs = {
        table.name.removeprefix("study_").replace("_mesh", ""): snapshot.read(
            table.name
        )
        for table in tables
    }
    return with_row_counts(studies, "nct_id", child_dfs)
