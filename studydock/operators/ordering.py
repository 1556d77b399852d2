"""Running totals, row numbers and gaps-and-islands without moving a whole group to one task.

Rows are range-partitioned into slices by sort key. Window functions run within each slice, and
cross-slice state is computed from a summary with one or two rows per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from studydock.sources.scratch import materialize

SLICE_COLUMN = "slice"


def with_range_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition rows into slices of similar size and add the partition ID as SLICE_COLUMN.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_slice_offsets(
    slices: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add `<name>_before`, the sum over preceding slices, for each column in `sum_cols`.

    Expects one row per group and slice.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slices.withColumns(
        {
            f"{name}_before": F.coalesce(F.sum(name).over(window), F.lit(0))
            for name in sum_cols
        }
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add per-group running totals that include the current row, and drop SLICE_COLUMN.

    Requires a SLICE_COLUMN that is non-decreasing in sort order. Group keys must not be null.
    """
    slice_key = [*group_cols, SLICE_COLUMN]
    sums = df.groupBy(*slice_key).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = with_slice_offsets(sums, group_cols, list(totals)).drop(*totals)
    window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (F.col(f"{name}_before") + F.sum(value).over(window)).alias(name)
        for name, value in totals.items()
    )
    return df.join(offsets, slice_key).select(
        *df.drop(SLICE_COLUMN).columns, *running_totals
    )


def with_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by `order_cols`."""
    return with_running_totals(
        with_range_slices(df, order_cols), [], order_cols, {output_col: F.lit(1)}
    )


def merge_consecutive_rows(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Merge each group's consecutive rows with the same value (null-safe) into islands.

    Returns `group_col`, `spell` (the 1-based island number), `value_col`, `rows`, `start` and
    `next_start`. The last two are structs of `order_cols`; `next_start` is null for a group's
    last island.
    """
    segments = _merge_within_slices(
        with_range_slices(df, [group_col, *order_cols]),
        group_col,
        order_cols,
        value_col,
    )
    is_boundary = (F.col("piece") == 1) | F.col("next_start").isNull()

    # Only a slice's first and last segments can continue into another slice, so the group window
    # needs at most two rows per slice. The last segment's increment also counts the interior ones.
    group_window = Window.partitionBy(group_col).orderBy(SLICE_COLUMN, "piece")
    increment = F.when(
        F.col("piece") == 1, _change_flag(value_col, group_window)
    ).otherwise(F.col("piece") - 1)
    boundary_segments = (
        segments.filter(is_boundary)
        .withColumn("begun", increment)
        .withColumn("spell", F.sum("begun").over(group_window))
        .withColumn(
            "next_start", F.coalesce("next_start", F.lead("start").over(group_window))
        )
    )
    boundary_islands = boundary_segments.groupBy(group_col, "spell", value_col).agg(
        F.sum("rows").alias("rows"),
        F.min("start").alias("start"),
        F.max_by("next_start", "start").alias("next_start"),
    )
    first_islands = boundary_segments.filter(F.col("piece") == 1).select(
        group_col, SLICE_COLUMN, "spell"
    )
    interior_islands = (
        segments.filter(~is_boundary)
        .join(first_islands, [group_col, SLICE_COLUMN])
        .withColumn("spell", F.col("spell") + F.col("piece") - 1)
    )
    return boundary_islands.unionByName(
        interior_islands.select(*boundary_islands.columns)
    )


def _merge_within_slices(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    slice_window = Window.partitionBy(group_col, SLICE_COLUMN).orderBy(*order_cols)
    return (
        df.withColumn("changes", _change_flag(value_col, slice_window))
        .withColumn("piece", F.sum("changes").over(slice_window))
        .groupBy(group_col, SLICE_COLUMN, "piece", value_col)
        .agg(F.count("*").alias("rows"), F.min(F.struct(*order_cols)).alias("start"))
        .withColumn("next_start", F.lead("start").over(slice_window.orderBy("piece")))
    )


def _change_flag(value_col: str, window: WindowSpec) -> Column:
    """Return 1 for the window's first row or if the value differs from the previous row, else 0."""
    is_unchanged = (F.row_number().over(window) > 1) & F.col(value_col).eqNullSafe(
        F.lag(value_col).over(window)
    )
    return (~is_unchanged).cast("int")
