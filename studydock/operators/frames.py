"""Helpers for creating, combining and aggregating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def empty(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    nulls = (
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    )
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals, such as report labels shown even without data."""
    column_values = zip(columns, zip(*rows, strict=True), strict=True)
    arrays = (F.lit(list(values)).alias(name) for name, values in column_values)
    return spark.range(0, 1, 1, 1).select(F.inline(F.arrays_zip(*arrays)))


def union(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)


def union_with_label(label_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with each source DataFrame's name."""
    return union(
        df.select(F.lit(name).alias(label_col), "*") for name, df in frames.items()
    )


def get_latest_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by `order_cols`.

    Using an aggregate allows partial aggregation before the shuffle: each task emits one row per
    key, regardless of how many versions or duplicates it reads.
    """
    payload = F.struct(*(name for name in df.columns if name not in key_cols))
    latest = F.max_by(payload, F.struct(*order_cols)).alias("winner")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "winner.*")


def get_mode_by_key(
    df: DataFrame, key_cols: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    """Return the weighted mode of `value_col` for each key; ties go to the smallest value."""
    value_weights = df.groupBy(*key_cols, value_col).agg(F.sum(weight).alias("weight"))
    mode = F.min_by(value_col, F.struct(-F.col("weight"), value_col))
    return value_weights.groupBy(*key_cols).agg(
        mode.alias(value_col), F.max("weight").alias("weight")
    )


def key_range_predicate(keys_df: DataFrame, column: str) -> Column:
    """Build a min/max pushdown predicate covering all values of a column, including any nulls.

    Apply it before joining to a small key set to skip files and row groups outside the key range.
    """
    value = F.col(column)
    is_timestamp = dict(keys_df.dtypes)[column] == "timestamp"
    # Collect timestamps as epoch microseconds to avoid time zone conversion.
    raw_value = F.unix_micros(value) if is_timestamp else value
    *bounds, has_null = keys_df.agg(
        F.min(raw_value), F.max(raw_value), F.bool_or(value.isNull())
    ).first()
    in_range = value.between(
        *(
            F.timestamp_micros(F.lit(bound)) if is_timestamp else bound
            for bound in bounds
        )
    )
    return in_range | value.isNull() if has_null else in_range


def semi_join_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in `keys_df`, using a null-safe semi join."""
    return _null_safe_join(df, keys_df, key_cols, "left_semi")


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `keys_df`, using a null-safe anti join."""
    return _null_safe_join(df, keys_df, key_cols, "left_anti")


def with_row_counts(
    parent_df: DataFrame, join_key: str, child_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one column per child DataFrame with the number of child rows for each parent.

    Child rows are counted in one aggregation before the join, so a hot key joins as a single row.
    """
    child_keys = union_with_label(
        "child", {name: df.select(join_key) for name, df in child_dfs.items()}
    )
    counts = child_keys.groupBy(join_key).agg(
        *(F.count_if(F.col("child") == name).alias(name) for name in child_dfs)
    )
    return parent_df.join(counts, join_key, "left").fillna(0, list(child_dfs))


def _null_safe_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    right_df = keys_df.selectExpr(*(f"{name} AS other_{name}" for name in key_cols))
    return df.join(
        right_df,
        F.expr(" AND ".join(f"{name} <=> other_{name}" for name in key_cols)),
        how,
    )
