"""Salting for skewed joins whose large side cannot be pre-aggregated.

Adaptive query execution splits a skewed partition only when both sides come straight from a
shuffle, and only by input size. Joins against an aggregate, or with fan-out, need explicit salting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 100_000

# Caps the broadcast size. Any key beyond the limit holds under 1/MAX_HOT_KEYS of the rows and is
# joined without salting.
MAX_HOT_KEYS = 10_000


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of `salts` each needs."""
    counts = df.groupBy(*key).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).cast("int").alias("salts")
    )
    return (
        counts.filter(F.col("salts") > 1)
        .orderBy(F.desc("salts"), *key)
        .limit(MAX_HOT_KEYS)
    )


def with_salt(df: DataFrame, hot_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Salt hot-key rows by content hash, so the salt is deterministic across task retries."""
    salt = F.pmod(F.hash(*df.columns), _salt_count())
    return (
        df.join(F.broadcast(hot_keys), list(key), "left")
        .withColumn("salt", salt)
        .drop("salts")
    )


def replicate_for_salts(
    df: DataFrame, hot_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Replicate each hot key's rows once per salt value."""
    salt = F.explode(F.sequence(F.lit(0), _salt_count() - 1))
    return (
        df.join(F.broadcast(hot_keys), list(key), "left")
        .withColumn("salt", salt)
        .drop("salts")
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join that spreads the hot keys of `df` across tasks."""
    hot_keys = find_hot_keys(df, key)
    replicated = replicate_for_salts(lookup, hot_keys, key)
    return (
        with_salt(df, hot_keys, key).join(replicated, [*key, "salt"], how).drop("salt")
    )


def _salt_count() -> Column:
    return F.coalesce("salts", F.lit(1))
