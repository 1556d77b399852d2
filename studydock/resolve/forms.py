"""Blocking for fuzzy matching: group names that may differ by one typo."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydock.functions.text import fuzzy_blocking_keys


def with_shared_forms(
    names: DataFrame, scope_col: str, name_col: str, needs_match: Column | bool = True
) -> DataFrame:
    """Return each row once per blocking key (`form`) it shares with another row in its scope.

    A key is kept only if at least one of its rows satisfies `needs_match`. `names` is read twice,
    so it should be materialized.

    `fuzzy_blocking_keys` generates one key per character, and nearly all are unique to the name.
    Keys are therefore matched as hashes alone, and only shared keys are joined back to their rows.
    """
    hashed = names.withColumn("row_hash", F.xxhash64(scope_col, name_col))
    keys = hashed.withColumn(
        "form", F.explode(fuzzy_blocking_keys(F.col(name_col)))
    ).select(
        "row_hash",
        scoped_form(scope_col, F.col("form")),
        F.lit(needs_match).alias("is_sought"),
    )
    key_window = Window.partitionBy("form")
    is_shared = (F.count("*").over(key_window) > 1) & F.max("is_sought").over(
        key_window
    )
    shared = (
        keys.withColumn("is_shared", is_shared)
        .filter("is_shared")
        .select("row_hash", "form")
    )
    # Force a sort-merge join: Spark estimates the size of exploded rows from their source file
    # and would otherwise broadcast them.
    return hashed.join(shared.hint("merge"), "row_hash").drop("row_hash")


def scoped_form(scope_col: str, blocking_key: Column) -> Column:
    """Hash a key from `fuzzy_blocking_keys` with its scope, so it matches only within that scope.

    This is the `form` column returned by `with_shared_forms`.
    """
    return F.xxhash64(scope_col, blocking_key).alias("form")
