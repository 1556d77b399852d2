"""Reconcile landed data against the manifests and the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.extract.manifests import read_manifests
from studydock.functions.keys import (
    MANIFEST_NAME,
    file_name,
    parent_prefix,
    is_data_file,
)
from studydock.functions.numbers import total
from studydock.functions.text import strip
from studydock.records.flatten import STUDY_COLUMNS


def manifest_reconciliation(lines: DataFrame) -> DataFrame:
    """Compare each folder's files and line count with its manifest's file list and record count."""
    data_line_no = F.when(is_data_file() & (strip("line") != ""), F.col("line_no"))
    landed = lines.groupBy("s3_key").agg(
        parent_prefix().alias("folder"),
        is_data_file().alias("landed"),
        F.count_distinct(data_line_no).alias("lines"),
    )
    manifest_entries = read_manifests(
        lines.filter(file_name() == MANIFEST_NAME)
    ).select(
        parent_prefix("manifest_key").alias("folder"),
        "s3_key",
        "readable",
        "records_claimed",
    )
    # One row per folder and key, whether the key has landed, is listed in the manifest, or both.
    per_key = (
        landed.unionByName(manifest_entries, allowMissingColumns=True)
        .groupBy("folder", "s3_key")
        .agg(
            (F.count_if("landed") > 0).alias("landed"),
            (F.col("s3_key").isNotNull() & (F.count("readable") > 0)).alias("listed"),
            *(
                F.max(name).alias(name)
                for name in ("lines", "readable", "records_claimed")
            ),
        )
    )
    has_landed = F.col("landed")
    is_listed = F.col("listed")
    is_readable = F.max("readable")
    manifest_status = (
        F.when(is_readable, "read")
        .when(~is_readable, "unreadable")
        .otherwise("missing")
    )
    per_folder = per_key.groupBy("folder").agg(
        manifest_status.alias("manifest"),
        F.count_if(has_landed).alias("files_landed"),
        total("lines").alias("lines_landed"),
        F.max("records_claimed").alias("records_claimed"),
        F.when(is_readable, F.count_if(is_listed & ~has_landed)).alias("files_missing"),
        F.when(is_readable, F.count_if(has_landed & ~is_listed)).alias(
            "files_unlisted"
        ),
    )
    is_complete = F.expr(
        "files_missing = 0 AND files_unlisted = 0 AND records_claimed = lines_landed"
    )
    return per_folder.withColumn("complete", F.coalesce(is_complete, F.lit(False)))


def detect_study_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify incoming studies as 'new', 'changed' or 'unchanged', and list changed columns."""
    # Semi-join first so that long text columns are only carried forward for incoming studies.
    existing = stored.join(incoming.select("nct_id"), "nct_id", "left_semi").select(
        "nct_id", F.struct(*STUDY_COLUMNS).alias("stored")
    )
    diff_sql = ", ".join(
        f"if({name} <=> stored.{name}, NULL, '{name}')"
        for name in sorted(STUDY_COLUMNS)
    )
    is_stored = F.col("stored").isNotNull()
    changed_columns = F.filter(
        F.expr(f"array({diff_sql})"), lambda x: is_stored & x.isNotNull()
    )
    change_type = (
        F.when(~is_stored, "new")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("unchanged")
    )
    compared = incoming.join(existing, "nct_id", "left").withColumn(
        "changed_columns", changed_columns
    )
    return compared.select(
        "nct_id",
        change_type.alias("change"),
        "changed_columns",
        F.col("s3_key").alias("source_key"),
    )
