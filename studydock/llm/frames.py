"""DataFrame helpers shared by the operators."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast threshold (rows x columns) for key or small-model tables. Larger tables are shuffled.
MAX_BROADCAST_VALUES = 1_000_000


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most MAX_BROADCAST_VALUES values.

    Triggers a count and ignores value sizes, so `df` should be materialized and hold short values.
    """
    is_small = df.count() * len(df.columns) <= MAX_BROADCAST_VALUES
    return F.broadcast(df) if is_small else df
