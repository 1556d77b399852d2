"""Incrementally track when all files listed in a run's manifest have landed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studydock.extract.manifests import read_manifests
from studydock.functions.keys import MANIFEST_NAME
from studydock.operators.frames import key_range_predicate
from studydock.schemas import LANDING_LINES, Table
from studydock.sources.scratch import Scratch
from studydock.store.versioned import Store
from studydock.streaming import runner
from studydock.streaming.totals import lookup_stored_rows

# One row per manifest line, plus one row per file with a null line_no and its latest landing time.
SEEN_LINES = Table(
    "seen", LANDING_LINES.columns, key=LANDING_LINES.key, sort=("s3_key",)
)

# One row per readable manifest and expected file, plus an unlisted row for the manifest itself.
EXPECTED_FILES = Table(
    "awaited",
    {"manifest_key": "string", "s3_key": "string", "listed": "boolean"},
    key=("manifest_key",),
    sort=("manifest_key",),
)

READINESS = Table(
    "readiness",
    {
        "manifest_key": "string",
        "files_listed": "bigint",
        "files_waiting": "bigint",
        "ready_at": "timestamp",
    },
    key=("manifest_key",),
)


def start(lines: DataFrame, path: str, interval: str | None = None) -> StreamingQuery:
    """Start or resume the readiness query over landed lines, storing all state under `path`."""
    store = _open_store(lines.sparkSession, path)
    store.create()
    manifest_line_no = F.when(
        F.col("s3_key").endswith(f"/{MANIFEST_NAME}"), F.col("line_no")
    )
    seen_lines = (
        lines.withColumn(
            "line_no",
            F.explode(F.array_distinct(F.array(F.lit(None), manifest_line_no))),
        )
        .withColumn("line", F.when(F.col("line_no").isNotNull(), F.col("line")))
        .groupBy("s3_key", "line_no", "line")
        .agg(F.max("landed_at").alias("landed_at"))
    )
    return runner.start(seen_lines, store, partial(_process_batch, store), interval)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Return each readable manifest's listed and missing file counts and when it became ready."""
    return _open_store(spark, path).snapshot().read(READINESS.name)


def _open_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, [SEEN_LINES, EXPECTED_FILES, READINESS])


def _process_batch(store: Store, batch: DataFrame, scratch: Scratch) -> None:
    """Reparse updated manifests, then recompute readiness for them and for any with new files."""
    updates = scratch.materialize(batch)
    in_batch_range = key_range_predicate(updates, "s3_key")
    draft = store.snapshot().upsert({SEEN_LINES.name: updates})
    seen_lines = draft.read(SEEN_LINES.name)
    is_line = F.col("line_no").isNotNull()

    updated_manifests = updates.filter(is_line).select("s3_key").distinct()
    manifests = read_manifests(
        seen_lines.filter(is_line & in_batch_range).join(
            updated_manifests, "s3_key", "left_semi"
        )
    )
    manifest_entries = manifests.filter("readable").selectExpr(
        "manifest_key",
        "coalesce(s3_key, manifest_key) AS s3_key",
        "s3_key IS NOT NULL AS listed",
    )
    reparsed_keys = updated_manifests.toDF("manifest_key")
    draft = draft.upsert({EXPECTED_FILES.name: manifest_entries}, reparsed_keys)

    expected_files = draft.read(EXPECTED_FILES.name)
    keys_with_arrivals = (
        expected_files.filter(in_batch_range)
        .join(updates, "s3_key", "left_semi")
        .select("manifest_key")
    )
    affected_keys = scratch.materialize(
        reparsed_keys.unionByName(keys_with_arrivals).distinct()
    )
    files_to_check = lookup_stored_rows(draft, EXPECTED_FILES, affected_keys)
    missing_count = F.count_if(F.col("landed_at").isNull())
    readiness = (
        files_to_check.join(
            seen_lines.filter(~is_line & key_range_predicate(files_to_check, "s3_key")),
            "s3_key",
            "left",
        )
        .groupBy("manifest_key")
        .agg(
            F.count_if("listed").alias("files_listed"),
            missing_count.alias("files_waiting"),
            F.when(missing_count == 0, F.max("landed_at")).alias("ready_at"),
        )
    )
    draft.upsert({READINESS.name: readiness}, affected_keys).commit()
