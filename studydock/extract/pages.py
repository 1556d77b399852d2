"""Reconstruct extraction runs from the registry API call log and land their pages.

A page's *response* is its latest attempt with status 200 and a JSON object body. A run *accepts*
consecutive pages starting at page 1 as long as they have responses, up to and including the first
response without a next-page token, which finishes the run.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.extract import scope
from studydock.functions.json import Json, with_json
from studydock.functions.keys import DEFAULT_PREFIX, page_key
from studydock.functions.numbers import total
from studydock.operators.frames import key_range_predicate
from studydock.operators.ordering import SLICE_COLUMN, with_running_totals
from studydock.schemas import API_PAGES, CALL_READINGS
from studydock.sources.filesystem import Folder
from studydock.sources.scratch import Scratch
from studydock.sources.textfiles import is_safe_key, write_files

log = logging.getLogger(__name__)

HTTP_OK = 200
PAGES_PER_SLICE = 10_000

_BODY = Json.document("parsed")


@dataclass(frozen=True)
class Extraction:
    """An API call log and the page metadata derived from it. Only `calls` holds the large bodies.

    `pages` has one row per requested page with its failed_attempts, the typed_year of its first
    attempt and, if it has a response, that response's attempt, start_year, page_token, fetched_at,
    records and next_token. `taken` holds the accepted pages and adds s3_key (null for an empty
    page), the run's cumulative total_records, and done.
    """

    calls: DataFrame
    pages: DataFrame
    taken: DataFrame
    prefix: str


def build_extraction(
    calls: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    scratch: Scratch | None = None,
    parsed_calls: DataFrame | None = None,
) -> Extraction:
    """Resolve each page's response and each run's accepted pages.

    Results are materialized in `scratch`, or by default in a new directory that persists after the
    call. Pass `parsed_calls` covering all calls to skip parsing the response bodies.
    """
    scratch = scratch or Scratch(calls.sparkSession)
    pages = scratch.materialize(
        _aggregate_pages(parse_calls(calls) if parsed_calls is None else parsed_calls)
    )
    return Extraction(
        calls, pages, scratch.materialize(_select_accepted_pages(pages, prefix)), prefix
    )


def parse_calls(calls: DataFrame) -> DataFrame:
    """Replace each call's body with its `records` count (null if it failed) and `next_token`."""
    studies = F.expr(_BODY["studies"].coerced("array<struct<>>"))
    record_count = F.when(
        F.expr(_BODY.is_object), F.coalesce(F.array_size(studies), F.lit(0))
    )
    return (
        with_json(
            calls, F.when(F.col("http_status") == HTTP_OK, F.col("body")), "parsed"
        )
        .withColumns(
            {
                "records": record_count,
                "next_token": F.expr(_BODY["nextPageToken"].filled_text),
            }
        )
        .select(*CALL_READINGS.columns)
    )


def land_pages(extraction: Extraction, landing: Folder) -> int:
    """Write each non-empty accepted page as one NDJSON file and return the file count.

    Each line is an entry's raw JSON with line breaks replaced by spaces. The write is idempotent:
    reruns overwrite the same files. Runs whose ID is not a safe directory name are skipped;
    `log_warnings` reports them.
    """
    bodies = _read_response_bodies(extraction).filter(is_safe_key(F.col("s3_key")))
    return write_files(
        bodies.select("s3_key", F.col("body").alias("text")),
        landing,
        _make_ndjson_converter(),
    )


def warnings(taken: DataFrame) -> DataFrame:
    """Return a (run_id, warning) row for each anomaly in the accepted pages."""
    page = F.col("page_num")
    year = F.col("start_year")
    messages = F.array(
        F.when(page == 1, scope.year_warning(year)),
        F.when(
            (F.col("records") == 0) & ~F.col("done"),
            F.format_string("page %d is empty but has a token for another", page),
        ),
        F.when(
            ~is_safe_key(F.col("s3_key")),
            F.format_string(
                "page %d is not landed, as the run id is unsafe in a path", page
            ),
        ),
    )
    return taken.select("run_id", F.explode(F.array_compact(messages)).alias("warning"))


def log_warnings(warnings_df: DataFrame) -> None:
    """Log each (run_id, warning) row, streaming rows to the driver one partition at a time."""
    for run_id, warning in warnings_df.toLocalIterator(prefetchPartitions=True):
        log.warning("Run %s: %s.", run_id, warning)


def get_resume_points(extraction: Extraction) -> DataFrame:
    """Return the state each run needs to resume without refetching or double-counting a page."""
    failures = extraction.pages.groupBy("run_id").agg(
        total("failed_attempts").alias("failed")
    )
    progress = extraction.taken.groupBy("run_id").agg(
        F.max("page_num").alias("last_page"),
        F.max_by("next_token", "page_num").alias("page_token"),
        F.sum("records").alias("records"),
        F.bool_or("done").alias("finished"),
    )
    return failures.join(progress, "run_id", "left").select(
        "run_id",
        F.when(F.col("finished"), "finalize").otherwise("fetch_page").alias("action"),
        (F.coalesce("last_page", F.lit(0)) + 1).alias("page_num"),
        "page_token",
        F.coalesce("records", F.lit(0)).alias("total_records"),
        F.col("failed").alias("failed_attempts"),
    )


def entries(extraction: Extraction) -> DataFrame:
    """Return the run_id and parsed `record` for every entry in the accepted pages."""
    responses = with_json(_read_response_bodies(extraction), F.col("body"), "parsed")
    exploded = responses.selectExpr(
        "run_id", f"explode({_BODY['studies'].entries}) AS entry"
    )
    return exploded.select(
        "run_id", F.to_variant_object(F.array("entry")).alias("record")
    )


def _read_response_bodies(extraction: Extraction) -> DataFrame:
    """Read the responses of non-empty accepted pages, pruning the log to their run_id range."""
    page_keys = extraction.taken.filter(F.col("records") > 0).select(
        *API_PAGES.key, "s3_key"
    )
    return extraction.calls.filter(key_range_predicate(page_keys, "run_id")).join(
        page_keys, list(API_PAGES.key)
    )


def _make_ndjson_converter() -> Callable[[bytes], bytes]:
    """Return a self-contained function that converts a valid response's entries to NDJSON.

    It only scans for JSON delimiters outside strings, because parsing and re-serializing the
    entries would alter numbers.
    """

    def to_ndjson(body: bytes) -> bytes:
        masked_body = body.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
        is_delimiter = masked_body.translate(
            bytes(code in b'"[]{},:' for code in range(256))
        )
        offsets = np.flatnonzero(np.frombuffer(is_delimiter, bool))
        delimiters = np.frombuffer(masked_body, "S1")[offsets]
        outside_string = np.cumsum(delimiters == b'"') % 2 == 0
        depth_deltas = 1 * np.isin(delimiters, [b"[", b"{"]) - np.isin(
            delimiters, [b"]", b"}"]
        )
        depths = np.cumsum(depth_deltas * outside_string)

        colons = np.flatnonzero((delimiters == b":") & outside_string & (depths == 1))
        field_names = [
            json.loads(body[offsets[colon - 2] : offsets[colon]]) for colon in colons
        ]
        array_start = dict(zip(field_names, colons + 1, strict=True))["studies"]
        array_end = array_start + np.argmax(depths[array_start:] == 1)
        is_comma = ((delimiters == b",") & outside_string & (depths == 2))[
            array_start:array_end
        ]
        boundaries = offsets[
            [array_start, *array_start + np.flatnonzero(is_comma), array_end]
        ]
        single_line = body.translate(bytes.maketrans(b"\r\n", b"  "))
        return b"\n".join(
            single_line[start + 1 : end].strip() for start, end in pairwise(boundaries)
        )

    return to_ndjson


def _aggregate_pages(parsed_calls: DataFrame) -> DataFrame:
    response = F.struct(
        "attempt", "start_year", "page_token", "fetched_at", "records", "next_token"
    )
    return (
        parsed_calls.withColumn(
            "answer", F.when(F.col("records").isNotNull(), response)
        )
        .groupBy("run_id", "page_num")
        .agg(
            F.count_if(F.isnull("answer")).alias("failed_attempts"),
            F.min_by("start_year", "attempt").alias("typed_year"),
            F.max("answer").alias("last"),
        )
        .select("run_id", "page_num", "failed_attempts", "typed_year", "last.*")
    )


def _select_accepted_pages(pages: DataFrame, prefix: str) -> DataFrame:
    page_num = F.col("page_num")
    done_flag = F.col("done").cast("int")
    successful_pages = pages.filter(
        F.col("attempt").isNotNull() & (page_num >= 1)
    ).withColumns(
        {
            "done": F.col("next_token").isNull(),
            SLICE_COLUMN: F.floor(page_num / PAGES_PER_SLICE),
        }
    )
    totals = {
        "answers": F.lit(1),
        "endings": done_flag,
        "total_records": F.col("records"),
    }
    with_totals = with_running_totals(
        successful_pages, ["run_id"], ["page_num"], totals
    )
    # Accept a page only if no earlier page is missing or has already finished the run.
    accepted = with_totals.filter(
        (F.col("answers") == page_num) & (F.col("endings") == done_flag)
    )
    key = F.when(F.col("records") > 0, page_key(prefix, F.col("run_id"), page_num))
    return accepted.drop("answers", "endings").withColumn("s3_key", key)
