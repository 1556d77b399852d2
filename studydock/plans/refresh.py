"""The scheduled refresh: land the fetched pages, finalize their runs and load the new files.

The store tracks the loaded attempt of each page. A page is *revised* if the log later has a newer
response for it, or its run now ends before it. Its studies are then rolled back, and all pages
loaded since are replayed. The final state matches a single refresh of the whole log.

The store also records each call's parse result, so a growing log is parsed incrementally.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.extract import manifests, pages
from studydock.functions.keys import DEFAULT_PREFIX, normalize_prefix
from studydock.load import ledger
from studydock.load.loader import Loader
from studydock.load.staging import DedupOrder
from studydock.operators.frames import key_range_predicate
from studydock.schemas import (
    CALL_READINGS,
    LANDED_PAGES,
    LEDGER,
    LOCATIONS,
    STUDIES,
    STUDY_SOURCES,
)
from studydock.sources.filesystem import Folder
from studydock.sources.landing import LandingFolder
from studydock.sources.scratch import Scratch, materialize
from studydock.sources.textfiles import is_safe_key
from studydock.store import summaries
from studydock.store.studies import restore_studies, upgrade_store
from studydock.store.versioned import Snapshot, Store


def refresh(
    calls: DataFrame,
    landing: Folder,
    store: Store,
    prefix: str = DEFAULT_PREFIX,
    origin: manifests.Origin = manifests.Origin(),
) -> DataFrame:
    """Update the store from a log of API calls and return a summary by status.

    Idempotent: responses already in the store are neither landed nor loaded again.
    """
    before = upgrade_store(store)
    with Scratch(store.spark) as scratch:
        parsed_calls = before.read(CALL_READINGS.name)
        join_key = list(CALL_READINGS.key)
        new_calls = scratch.materialize(
            pages.parse_calls(filter_incremental_calls(calls, parsed_calls))
        )
        prior_calls = parsed_calls.join(calls, join_key, "left_semi").join(
            new_calls, join_key, "left_anti"
        )
        extraction = pages.build_extraction(
            calls, prefix, scratch, prior_calls.unionByName(new_calls)
        )
        revised = _find_revised_pages(extraction, before.read(LANDED_PAGES.name))
        replay_from = revised.agg(F.min("base_version")).first()[0]
        pending = materialize(
            _select_pages_to_land(extraction.taken, before, replay_from)
        )
        if replay_from:
            stale_studies = before.read(STUDY_SOURCES.name).join(
                revised, "s3_key", "left_semi"
            )
            restore_studies(before, store.snapshot(replay_from), stale_studies).commit()

        pages.log_warnings(pages.warnings(extraction.taken))
        landed = pages.land_pages(replace(extraction, taken=pending), landing)
        manifests.finalize(extraction, landing, origin)
        metadata_updates = (
            {} if new_calls.isEmpty() else {CALL_READINGS.name: new_calls}
        )
        if landed or replay_from:
            source = LandingFolder(landing)
            loader = Loader(
                store, source, force=True, order=DedupOrder.PAGE, reports=scratch
            )
            report = loader.store_data(pending, normalize_prefix(prefix))
            removed = revised.join(pending, "s3_key", "left_anti")
            metadata_updates[LEDGER.name] = ledger.entries(report, datetime.now(UTC))
            metadata_updates[LANDED_PAGES.name] = pending.unionByName(
                removed, allowMissingColumns=True
            )
        if metadata_updates:
            # If the refresh fails before this commit, a retry repeats all of the above.
            store.snapshot().upsert(metadata_updates).commit()
    return summarize_changes_by_status(before, store.snapshot(), pending)


def filter_incremental_calls(calls: DataFrame, parsed_calls: DataFrame) -> DataFrame:
    """Filter the log to the run ID and time ranges that cover all calls not in `parsed_calls`.

    This is a plain scan filter, so older response bodies are skipped and no body is shuffled.
    """
    if parsed_calls.isEmpty():
        return calls
    unparsed = calls.join(parsed_calls, list(CALL_READINGS.key), "left_anti")
    return calls.filter(
        key_range_predicate(unparsed, "run_id")
        & key_range_predicate(unparsed, "fetched_at")
    )


def summarize_changes_by_status(
    before: Snapshot, after: Snapshot, files: DataFrame
) -> DataFrame:
    """Count all studies, their locations, and the inserts and updates from `files`, by status."""
    from_files = after.read(STUDY_SOURCES.name).join(files, "s3_key", "left_semi")
    upserted = summaries.with_action(from_files.select("nct_id"), before)
    studies = after.read(STUDIES.name).select("nct_id", "overall_status")
    return (
        summaries.with_child_counts(
            studies.join(upserted, "nct_id", "left"), after, LOCATIONS
        )
        .groupBy("overall_status")
        .agg(
            F.count("*").alias("studies"),
            F.count_if(F.col("action") == "inserted").alias("inserted"),
            F.count_if(F.col("action") == "updated").alias("updated"),
            F.sum("locations").alias("locations"),
        )
    )


def _find_revised_pages(extraction: pages.Extraction, landed: DataFrame) -> DataFrame:
    """Find landed pages that have a newer response, are past their run's end, or are reinstated.

    Each row has the page's current attempt, which is null for pages past the end of the run.
    """
    responses = extraction.pages.selectExpr("run_id", "page_num", "attempt AS newest")
    runs = extraction.taken.groupBy("run_id").agg(
        F.max("page_num").alias("last_page"), F.bool_or("done").alias("finished")
    )
    return (
        landed.join(runs, "run_id")
        .join(responses, ["run_id", "page_num"])
        .filter("""if(page_num <= last_page,
                attempt IS NULL OR attempt < newest,
                finished AND attempt IS NOT NULL)""")
        .withColumn("attempt", F.expr("if(page_num <= last_page, newest, NULL)"))
        .select(*landed.columns)
    )


def _select_pages_to_land(
    accepted_pages: DataFrame, snapshot: Snapshot, replay_from: int | None
) -> DataFrame:
    """Select new pages and, when replaying, pages loaded since store version `replay_from`."""
    files = accepted_pages.filter(is_safe_key(F.col("s3_key")))
    versions = snapshot.read(LANDED_PAGES.name).select("s3_key", "base_version")
    return (
        ledger.with_known_flag(files, snapshot.read(LEDGER.name))
        .join(versions, "s3_key", "left")
        .filter(~F.col("known") | (F.col("base_version") >= F.lit(replay_from)))
        .fillna(snapshot.version, ["base_version"])
    )
