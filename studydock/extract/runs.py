"""Manage extraction runs from initialization to manifest, with checkpointed, resumable state.

A run's state is one row: its origin (api_base_url, bucket, prefix), filter (start_year,
query_filter), pagination cursor (page_num, page_token), totals (total_records, files, warnings)
and status: 'open' while in progress, then 'completed', or 'failed' if it produced no files.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.extract import pages, scope
from studydock.extract.manifests import Origin, write_manifests
from studydock.extract.pages import Extraction
from studydock.functions.keys import parent_prefix, page_key
from studydock.functions.text import null_if_empty, strip
from studydock.sources.filesystem import Folder
from studydock.sources.landing import LandingFolder
from studydock.sources.outputs import publish
from studydock.sources.scratch import Scratch


def start(extraction: Extraction, landing: Folder, origin: Origin) -> DataFrame:
    """Return the initial state of each run in the extraction log."""
    raw_year = F.coalesce(strip(F.min_by("typed_year", "page_num")), F.lit(""))
    runs = extraction.pages.groupBy("run_id").agg(raw_year.alias("start_year"))
    return runs.withColumns(origin.columns(landing, extraction.prefix)).select(
        "*",
        scope.query_filter(F.col("start_year")).alias("query_filter"),
        F.lit(1).alias("page_num"),
        F.lit(None).cast("string").alias("page_token"),
        *(
            F.lit(0).cast("long").alias(name)
            for name in ("total_records", "files", "warnings")
        ),
        F.lit("open").alias("status"),
    )


def advance_runs(
    state: DataFrame,
    extraction: Extraction,
    landing: Folder,
    checkpoint_path: str,
    last_page: int | None = None,
) -> DataFrame:
    """Land the pending pages of open runs, finalize completed runs, and checkpoint the new state.

    Runs resume from their state alone, and pages before page_num are never rewritten. The state is
    written last, as JSON at a new path, so the previous checkpoint remains valid after a failure.
    """
    is_open = F.col("status") == "open"
    cursors = state.filter(is_open).selectExpr(
        "run_id", "prefix", "page_num AS first_page"
    )
    is_pending = F.col("page_num").between(
        F.col("first_page"), last_page or F.col("page_num")
    )
    key = F.concat("prefix", page_key("", F.col("run_id"), F.col("page_num")))
    with Scratch(state.sparkSession) as scratch:
        pending_pages = scratch.materialize(
            extraction.taken.join(cursors, "run_id")
            .filter(is_pending)
            .withColumns(
                {"s3_key": F.when(F.col("records") > 0, key), "start_year": F.lit("")}
            )
        )
        pages.land_pages(replace(extraction, taken=pending_pages), landing)

        # Check only runs with no warnings so far, so the invalid-year warning is never repeated.
        year_checks = state.filter(is_open & (F.col("warnings") == 0)).select(
            "run_id", scope.year_warning(F.col("start_year")).alias("warning")
        )
        warnings = year_checks.filter("warning IS NOT NULL").unionByName(
            pages.warnings(pending_pages)
        )
        pages.log_warnings(warnings)

        new_state = scratch.materialize(
            _update_run_state(state, pending_pages, warnings)
        )
        _finalize_runs(
            new_state.filter("status = 'completed' AND completed_at IS NOT NULL"),
            landing,
        )
        return publish(new_state.drop("completed_at"), checkpoint_path, "json")


def _update_run_state(
    state: DataFrame, landed_pages: DataFrame, warnings: DataFrame
) -> DataFrame:
    progress = landed_pages.groupBy("run_id").agg(
        F.max(F.struct("page_num", "next_token", "done")).alias("last"),
        F.sum("records").alias("new_records"),
        F.count("s3_key").alias("new_files"),
        F.max("fetched_at").alias("completed_at"),
    )
    warning_counts = warnings.groupBy("run_id").agg(F.count("*").alias("new_warnings"))
    update_exprs = {
        "page_num": "nvl(last.page_num + 1, page_num)",
        "page_token": "nvl2(last, last.next_token, page_token)",
        "total_records": "total_records + new_records",
        "files": "files + new_files",
        "warnings": "warnings + new_warnings",
        "status": "if(last.done, if(files + new_files > 0, 'completed', 'failed'), status)",
    }
    joined = (
        state.join(progress, "run_id", "left")
        .join(warning_counts, "run_id", "left")
        .fillna(0)
    )
    updated = joined.withColumns(
        {name: F.expr(expr) for name, expr in update_exprs.items()}
    )
    return updated.select(*state.columns, "completed_at")


def _finalize_runs(completed_runs: DataFrame, landing: Folder) -> None:
    """Write each completed run's manifest from the data files in its folder."""
    if completed_runs.isEmpty():
        return
    runs = completed_runs.withColumns(
        {
            "start_year_filter": null_if_empty("start_year"),
            "total_pages": F.col("page_num") - 1,
            "total_records_fetched": F.col("total_records"),
        }
    )
    folders = runs.select(
        "run_id", F.concat("prefix", "run_id", F.lit("/")).alias("folder")
    )
    files = LandingFolder(landing).data_files_in(folders.select("folder"))
    write_manifests(
        runs, files.join(folders, parent_prefix() == F.col("folder")), landing
    )
