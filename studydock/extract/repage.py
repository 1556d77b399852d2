"""Compact the latest record of every study into a single run to speed up store rebuilds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.extract import scope
from studydock.extract.manifests import Origin, write_manifests
from studydock.functions.keys import DEFAULT_PREFIX, normalize_prefix, page_key
from studydock.operators.frames import get_latest_by_key
from studydock.operators.ordering import with_row_number
from studydock.records.lines import LINE_KEY, records, trimmed_line
from studydock.sources.filesystem import Folder
from studydock.sources.textfiles import write_lines

MAX_PAGE_SIZE = 1000


def format_run_id(started_at: datetime) -> str:
    """Format a start time as a UTC run ID."""
    return started_at.astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")


def repaginate(
    lines: DataFrame,
    landing: Folder,
    page_size: int = MAX_PAGE_SIZE,
    prefix: str = DEFAULT_PREFIX,
    started_at: datetime | None = None,
    origin: Origin = Origin(),
) -> DataFrame:
    """Write the latest records, ordered by nct_id, as a new run of full pages with a manifest.

    Returns each study's new position (page_num, line_no) and source file (source_key).
    """
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"The page size must be from 1 to {MAX_PAGE_SIZE}, not {page_size}."
        )
    started_at = started_at or datetime.now(UTC)
    run_id = format_run_id(started_at)
    if landing.exists(normalize_prefix(prefix) + run_id):
        raise FileExistsError(f"The run {run_id} exists already in {landing.uri}.")

    # Deduplicate and number rows using only key columns; the text is joined back afterwards.
    latest_keys = get_latest_by_key(
        records(lines).select("nct_id", *LINE_KEY), ["nct_id"], LINE_KEY
    )
    source_cols = {"s3_key": "source_key", "line_no": "source_line"}
    offset = F.col("number") - 1
    page_num = (F.floor(offset / page_size) + 1).cast("int")
    assignments = with_row_number(
        latest_keys.withColumnsRenamed(source_cols), ["nct_id"], "number"
    ).withColumns(
        {
            "page_num": page_num,
            "line_no": (offset % page_size + 1).cast("int"),
            "s3_key": page_key(prefix, F.lit(run_id), page_num),
        }
    )
    source_lines = lines.select(
        *LINE_KEY, trimmed_line().alias("text")
    ).withColumnsRenamed(source_cols)
    page_lines = source_lines.join(assignments, list(source_cols.values())).repartition(
        "s3_key"
    )
    write_lines(
        page_lines.select(*LINE_KEY, "text").dropDuplicates(list(LINE_KEY)),
        landing,
        ["line_no"],
    )

    files = assignments.groupBy(F.lit(run_id).alias("run_id"), "s3_key").count()
    run_summary = files.groupBy("run_id").agg(
        F.lit(scope.PHASE_FILTER).alias("query_filter"),
        F.lit(None).cast("string").alias("start_year_filter"),
        F.count("*").alias("total_pages"),
        F.sum("count").alias("total_records_fetched"),
        F.lit(started_at).alias("completed_at"),
    )
    write_manifests(
        run_summary.withColumns(origin.columns(landing, prefix)), files, landing
    )
    return assignments.select("nct_id", "page_num", "line_no", "source_key")
