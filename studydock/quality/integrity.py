"""Integrity checks for the stored tables, as no database enforces their keys or value ranges."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from studydock import schemas
from studydock.functions.numbers import total
from studydock.functions.text import strip
from studydock.operators.frames import create_literal_df, union_with_label
from studydock.sources.tables import TableProvider

# Unique key columns per table, in addition to nct_id.
UNIQUE_KEYS = {
    schemas.STUDIES.name: (),
    schemas.PHASES.name: ("phase",),
    schemas.CONDITIONS.name: ("condition_name",),
    schemas.SPONSORS.name: ("sponsor_type", "name"),
}

# Row-level rules per table, as (rule name, violation condition).
RANGE_RULES = {
    schemas.STUDIES.name: ("date_order", "completion_date < start_date"),
    schemas.LOCATIONS.name: (
        "coordinate_range",
        "abs(latitude) > 90 OR abs(longitude) > 180",
    ),
}

# Length of a SHA-256 hex digest. Strings of at least this many bytes are compared by digest.
_DIGEST_LENGTH = 64


def build_integrity_report(
    tables: TableProvider, child_tables: Iterable[schemas.Table] = schemas.CHILD_TABLES
) -> DataFrame:
    """Count checked rows and orphaned, duplicate or out-of-range rows per table and rule.

    Each table is scanned once and aggregated per study before a single join with `studies`.
    """
    frames = {
        table.name: tables.read(table.name)
        for table in (schemas.STUDIES, *child_tables)
    }
    per_study = union_with_label(
        "table_name",
        {name: _aggregate_per_study(name, df) for name, df in frames.items()},
    )
    stored_ids = frames[schemas.STUDIES.name].select(
        "nct_id", F.lit(True).alias("stored")
    )
    per_table = (
        per_study.join(stored_ids, "nct_id", "left")
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("checked"),
            total(F.when(F.col("stored").isNull(), F.col("rows"))).alias("orphans"),
            F.sum(F.col("rows") - F.col("keys")).alias("repeats"),
            F.sum("out_of_range").alias("out_of_range"),
        )
    )
    rules = [(name, "orphan") for name in frames if name != schemas.STUDIES.name]
    rules += [(name, "repeated_key") for name in UNIQUE_KEYS]
    rules += [(name, rule) for name, (rule, _) in RANGE_RULES.items()]
    violations = (
        F.when(F.col("rule") == "orphan", F.col("orphans"))
        .when(F.col("rule") == "repeated_key", F.col("repeats"))
        .otherwise(F.col("out_of_range"))
    )
    return (
        create_literal_df(per_table.sparkSession, ["table_name", "rule"], rules)
        .join(per_table, "table_name", "left")
        .select("table_name", "rule", "checked", violations.alias("violations"))
        .fillna(0)
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Compute each column's null, blank and distinct counts and its fill rate in one scan."""
    unpivoted = df.select(
        F.posexplode(F.array(*map(_comparison_key, df.schema.fields))).alias(
            "position", "value"
        )
    )
    value, row_count = F.col("value"), F.col("count")
    profile = (
        unpivoted.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(row_count).alias("total"),
            F.sum(F.when(value.isNull(), row_count)).alias("nulls"),
            F.sum(F.when(strip(value) == "", row_count)).alias("blanks"),
            F.count(value).alias("distinct_values"),
        )
    )
    columns = create_literal_df(
        df.sparkSession, ["position", "column_name"], enumerate(df.columns)
    )
    filled_count = F.col("total") - F.col("nulls") - F.col("blanks")
    counts = columns.join(profile, "position", "left").drop("position").fillna(0)
    return counts.withColumn("filled_share", F.try_divide(filled_count, "total"))


def _aggregate_per_study(table_name: str, df: DataFrame) -> DataFrame:
    _, violation_sql = RANGE_RULES.get(table_name, (None, "false"))
    per_key = df.groupBy("nct_id", *UNIQUE_KEYS.get(table_name, ())).agg(
        F.count("*").alias("rows"),
        F.count_if(F.expr(violation_sql)).alias("out_of_range"),
    )
    return per_key.groupBy("nct_id").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("keys"),
        F.sum("out_of_range").alias("out_of_range"),
    )


def _comparison_key(field: StructField) -> Column:
    """Encode the column as a short string that preserves equality and keeps blank values blank."""
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(value).cast("string")
    if isinstance(field.dataType, StringType):
        should_hash = (F.octet_length(value) >= _DIGEST_LENGTH) & value.rlike(r"(?U)\S")
        return F.when(should_hash, F.sha2(value, 256)).otherwise(value)
    return value.cast("string")
