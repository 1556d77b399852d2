"""Read and write run manifests, the JSON file in each run's directory describing its output."""

import logging
from dataclasses import dataclass
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.extract import scope
from studydock.extract.pages import Extraction, log_warnings
from studydock.functions.json import ENTRY, Json, with_json
from studydock.functions.keys import normalize_prefix, is_data_file, manifest_key
from studydock.functions.text import null_if_empty, strip
from studydock.records.lines import LINE_KEY, trimmed_line
from studydock.sources.filesystem import Folder
from studydock.sources.scratch import materialize
from studydock.sources.textfiles import is_safe_key, write_lines

log = logging.getLogger(__name__)

LINES_PER_BLOCK = 1000

_MANIFEST = Json.document("manifest")
_FILTER_FIELDS = ("query_filter", "start_year_filter")

# Matches a line containing only a JSON string without escapes, followed by a comma.
_LIST_ENTRY = r'\A[ \t]*"([^"\\\x00-\x1f]*)",[ \t\r]*\z'

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


@dataclass(frozen=True)
class Origin:
    """The API base URL and bucket recorded in manifests.

    `bucket` defaults to the bucket in the landing directory's URI, or the full URI if it has none.
    `api_base_url` is written as null if unset.
    """

    api_base_url: str | None = None
    bucket: str | None = None

    def columns(self, landing: Folder, prefix: str) -> dict[str, Column]:
        """Return literal api_base_url, bucket and prefix columns for runs under the prefix."""
        values = {
            "api_base_url": self.api_base_url,
            "bucket": self.bucket or urlsplit(landing.uri).netloc or landing.uri,
            "prefix": normalize_prefix(prefix),
        }
        return {name: F.lit(value).cast("string") for name, value in values.items()}


def summarize_finished_runs(taken: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per finished run with its filter, totals and any `extra_aggs`.

    A run that landed no files is marked 'failed' so it is not mistaken for a successful run.
    """
    raw_start_year = F.min_by("start_year", "page_num")
    runs = taken.groupBy("run_id").agg(
        F.when(F.count("s3_key") > 0, "completed").otherwise("failed").alias("status"),
        scope.query_filter(raw_start_year).alias("query_filter"),
        null_if_empty(strip(raw_start_year)).alias("start_year_filter"),
        F.max("page_num").alias("total_pages"),
        F.sum("records").alias("total_records_fetched"),
        F.bool_or("done").alias("finished"),
        *extra_aggs,
    )
    return runs.filter("finished").drop("finished")


def finalize(extraction: Extraction, landing: Folder, origin: Origin = Origin()) -> int:
    """Write a manifest per completed run and return the count. Log an error for failed runs."""
    runs = summarize_finished_runs(
        extraction.taken, F.max("fetched_at").alias("completed_at")
    )
    if failed_count := runs.filter(F.col("status") == "failed").count():
        log.error(
            "%d runs finished without a record; check their filters.", failed_count
        )
    runs_with_origin = runs.withColumns(origin.columns(landing, extraction.prefix))
    return write_manifests(runs_with_origin, extraction.taken, landing)


def rebuild_manifests(
    lines: DataFrame, keys: DataFrame, landing: Folder, prefix: str, origin: Origin
) -> DataFrame:
    """Rebuild the manifest of each run under the prefix from the files in its directory.

    `keys` lists all landed files and `lines` holds their contents. A run's filter is copied from
    its existing manifest. Runs with no data files are marked failed and get no manifest. Returns
    one row per run with its status, its files and, if completed, its manifest fields.
    """
    prefix = normalize_prefix(prefix)
    key = F.col("s3_key")
    run_dir = F.regexp_extract(F.substr(key, F.lit(len(prefix) + 1)), r"\A([^/]+)/", 1)
    run_id = F.when(key.startswith(prefix), null_if_empty(run_dir)).alias("run_id")
    non_blank_lines = lines.filter(is_data_file() & (trimmed_line() != "")).select(
        *LINE_KEY
    )
    files = materialize(
        non_blank_lines.unionByName(keys.select(key), allowMissingColumns=True)
        .filter(run_id.isNotNull())
        .groupBy(run_id, key)
        .agg(F.count_distinct("line_no").alias("lines"))
    )
    old_manifests = read_manifests(
        lines.filter(key == manifest_key(prefix, run_id))
    ).filter(key.isNull())
    totals = files.groupBy("run_id").agg(
        F.count_if(is_data_file()).alias("total_pages"),
        F.sum("lines").alias("total_records_fetched"),
        manifest_key(prefix, F.col("run_id")).alias("manifest_key"),
    )
    metadata_cols = {
        "completed_at": F.current_timestamp(),
        **origin.columns(landing, prefix),
    }
    completed_runs = materialize(
        totals.filter("total_pages > 0")
        .join(
            old_manifests.select("manifest_key", *_FILTER_FIELDS),
            "manifest_key",
            "left",
        )
        .withColumns(metadata_cols)
    )
    empty_runs = completed_runs.filter("total_records_fetched = 0")
    log_warnings(empty_runs.select("run_id", F.lit("it has files but no record")))
    write_manifests(completed_runs, files.filter(is_data_file()), landing)

    data_file_keys = F.sort_array(F.collect_list(F.when(is_data_file(), key))).alias(
        "files"
    )
    status = F.when(F.size("files") > 0, "completed").otherwise("failed")
    runs = files.groupBy("run_id").agg(data_file_keys).withColumn("status", status)
    return runs.join(completed_runs, "run_id", "left")


def write_manifests(runs: DataFrame, files: DataFrame, landing: Folder) -> int:
    """Write a manifest for each run present in `files` (run_id, s3_key) and return the count.

    `runs` has the columns from `summarize_finished_runs` and `Origin.columns`, plus completed_at.
    The file list is streamed into the manifest line by line, never collected into a single value.
    """
    files = files.select("run_id", "s3_key").filter(is_safe_key(F.col("s3_key")))
    runs = runs.join(
        files.groupBy("run_id").agg(F.max("s3_key").alias("last_file")), "run_id"
    )
    fields = {
        "run_timestamp": F.col("run_id"),
        "phase_filter": F.lit(scope.PHASE_FILTER),
        "query_filter": F.col("query_filter"),
        "start_year_filter": F.col("start_year_filter"),
        "api_base_url": F.col("api_base_url"),
        "total_pages": F.col("total_pages"),
        "total_records_fetched": F.col("total_records_fetched"),
        "s3_bucket": F.col("bucket"),
        "s3_prefix": F.col("prefix"),
    }
    header = "{\n" + "".join(f'  "{name}": %s,\n' for name in fields) + '  "files": ['
    footer = '    %s\n  ],\n  "completed_at": %s\n}'
    header_and_footer = F.create_map(
        F.lit(0),
        F.format_string(header, *map(_as_json, fields.values())),
        F.lit(2),
        F.format_string(
            footer, _as_json(F.col("last_file")), _as_json(F.col("completed_at"))
        ),
    )
    target_key = F.concat("prefix", manifest_key("", F.col("run_id"))).alias("s3_key")
    file_entries = (
        files.join(runs.select("run_id", "prefix", "last_file"), "run_id")
        .filter(F.col("s3_key") < F.col("last_file"))
        .select(
            target_key,
            F.lit(1).alias("part"),
            F.format_string("    %s,", _as_json(F.col("s3_key"))).alias("text"),
        )
    )
    lines = runs.select(
        target_key, F.explode(header_and_footer).alias("part", "text")
    ).unionByName(file_entries)
    return write_lines(lines, landing, ["part", "text"])


def read_manifests(lines: DataFrame) -> DataFrame:
    """Parse manifest files from their lines, which may be duplicated or out of order.

    Returns one row per manifest_key and listed s3_key, plus one per manifest with a null s3_key.
    Each row has `readable` (whether the manifest parses as a JSON object), records_claimed and
    the filter fields.

    A very large run's file list would not fit in a single value, so blocks containing only list
    entries are replaced with a placeholder before parsing and joined back on it afterwards.
    """
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block")
    is_list = F.bool_and(F.col("line").rlike(_LIST_ENTRY)) & (F.count("*") > 1)
    blocks = (
        lines.select("s3_key", "line_no", "line")
        .distinct()
        .groupBy(F.col("s3_key").alias("manifest_key"), block)
        .agg(
            _collect_sorted("line_no", F.col("line")).alias("lines"),
            is_list.alias("is_list"),
        )
        .withColumn("entry", F.concat(F.lit(uuid4().hex), "block"))
    )
    # Keep the first line, which may be an object key's value. Later ones are only valid in arrays.
    collapsed_block = F.format_string('%s"%s",', F.col("lines")[0], "entry")
    text = F.when(F.col("is_list"), collapsed_block).otherwise(
        F.array_join("lines", "\n")
    )
    manifest_texts = blocks.groupBy("manifest_key").agg(
        _collect_sorted("block", text).alias("texts")
    )
    entries = with_json(
        manifest_texts, F.array_join("texts", "\n"), "manifest"
    ).selectExpr(
        "manifest_key",
        f"{_MANIFEST.is_object} AS readable",
        f"{_MANIFEST['total_records_fetched'].integer('bigint')} AS records_claimed",
        *(f"{_MANIFEST[name].text} AS {name}" for name in _FILTER_FIELDS),
        f"explode(array_append({_MANIFEST['files'].each(ENTRY.text)}, string(NULL))) AS entry",
    )
    omitted_keys = F.transform(
        F.slice("lines", 2, LINES_PER_BLOCK),
        lambda line: F.regexp_extract(line, _LIST_ENTRY, 1),
    )
    return (
        entries.join(blocks.filter("is_list"), ["manifest_key", "entry"], "left")
        .withColumn("s3_key", F.explode(F.coalesce(omitted_keys, F.array("entry"))))
        .select(
            "manifest_key", "s3_key", "readable", "records_claimed", *_FILTER_FIELDS
        )
        .distinct()
    )


def _collect_sorted(order: str, value: Column) -> Column:
    """Aggregate values into an array sorted by the `order` column."""
    return F.sort_array(F.collect_list(F.struct(order, value.alias("value"))))["value"]


def _as_json(value: Column) -> Column:
    """Serialize a scalar as JSON. Needed because `to_json` only accepts complex types."""
    return F.btrim(F.to_json(F.array(value), _JSON_OPTIONS), F.lit("[]"))
