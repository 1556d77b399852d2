"""Jobs that load a dataset's landing data into a store and report on the result.

The store is initialized from the dataset's tables, which are never modified. Its files are written
to `store`, or by default to a new directory under the shared checkpoint directory. `loaded_at`
defaults to the current time.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock import schemas
from studydock.functions.keys import parse_run_id
from studydock.load import ledger, outcomes
from studydock.load.loader import Loader, NoDataFiles
from studydock.load.staging import count_lines_by_file, get_line_kinds
from studydock.operators.frames import with_row_counts
from studydock.operators.ordering import with_row_number
from studydock.records.flatten import (
    STUDY_COLUMNS,
    explode_child_rows,
    get_latest_studies,
)
from studydock.schemas import CHILD_TABLES, LEDGER, LOCATIONS, STUDIES, STUDY_SOURCES
from studydock.sources.scratch import Scratch, materialize
from studydock.sources.tables import Dataset
from studydock.store import summaries
from studydock.store.studies import attach_store, create_store, build_study_rows
from studydock.store.versioned import Snapshot


def load_all_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load every file not yet in the ledger and report each file's outcome."""
    return outcomes.build_file_report(_create_loader(spark, data_dir, store).run("all"))


def load_run(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    store: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Load one run (the latest by default) and report its totals and the store's new row counts.

    Only the run's files are read. If `run_id` and `prefix` are given, no other files are listed.
    """
    loader = _create_loader(spark, data_dir, store)
    run_id = (
        run_id
        or loader.landing.data_files(prefix).agg(F.max(parse_run_id())).first()[0]
    )
    if not run_id:
        raise NoDataFiles("No run has a data file.")
    totals = loader.load_run(run_id, prefix).agg(
        F.lit(run_id).alias("run_id"), *outcomes.totals()
    )
    after = loader.store.snapshot()
    return totals.drop("files_empty").select(
        "*",
        after.read(STUDIES.name).agg(F.count("*")).scalar().alias("studies_after"),
        after.read(LOCATIONS.name).agg(F.count("*")).scalar().alias("locations_after"),
    )


def load_file(
    spark: SparkSession,
    data_dir: str,
    key: str | None = None,
    force: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Load one file (the first pending one by default) and return the studies it upserted."""
    loader = _create_loader(spark, data_dir, store, force=force)
    before = loader.store.snapshot()
    pending_files = ledger.filter_pending(
        loader.landing.data_files(), before.read(LEDGER.name)
    )
    if key := key or pending_files.agg(F.min("s3_key")).first()[0]:
        loader.run("file", key=key)
    after = loader.store.snapshot()

    from_this_load = (F.col("s3_key") == key) & F.lit(after.version > before.version)
    upserted = summaries.with_action(
        after.read(STUDY_SOURCES.name).filter(from_this_load), before
    )
    studies = upserted.join(after.read(STUDIES.name), "nct_id").select(
        "nct_id", "s3_key", "line_no", "action", "overall_status", "enrollment_count"
    )
    locations = after.read(LOCATIONS.name).join(
        upserted.select("nct_id"), "nct_id", "left_semi"
    )
    return with_row_counts(studies, "nct_id", {"locations": locations})


def load_first_backfill(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill a new store from landing files only and return row counts for its ten tables."""
    target = create_store(spark, store or Scratch(spark).path("store"))
    Loader(target, Dataset(spark, data_dir).landing()).run("all")
    return summaries.count_store_rows(target.snapshot())


def load_forced_reload(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Reload all files regardless of the ledger and return each study with its source file."""
    loader = _create_loader(spark, data_dir, store, force=True)
    loader.load(loader.landing.data_files())
    after = loader.store.snapshot()
    studies = summaries.with_source_key(after).select(
        "nct_id",
        "source_key",
        "overall_status",
        "enrollment_count",
        "last_update_post_date",
    )
    return summaries.with_child_counts(studies, after, schemas.CONDITIONS)


def load_resume_after_stop(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Simulate a crash between data and ledger commits, resume the load and count all child rows.

    The first half of the pending files is written, but the last of them gets no ledger entry. The
    restart uses only the persisted store and must produce the same result as an uninterrupted load.
    """
    initial_loader = _create_loader(spark, data_dir, store)
    pending_files = ledger.filter_pending(
        initial_loader.landing.data_files(),
        initial_loader.store.snapshot().read(LEDGER.name),
    )
    ordered_files = with_row_number(pending_files, ["s3_key"], "load_order")
    if midpoint := ordered_files.filter(
        F.col("load_order") == (ordered_files.count() + 1) // 2
    ).first():
        stored_files = initial_loader.store_data(
            pending_files.filter(F.col("s3_key") <= midpoint.s3_key)
        )
        initial_loader.enter_in_ledger(
            stored_files.filter(F.col("s3_key") < midpoint.s3_key)
        )

    restarted_loader = _create_loader(spark, data_dir, initial_loader.store.folder.uri)
    restarted_loader.load(restarted_loader.landing.data_files())
    after = restarted_loader.store.snapshot()
    studies = after.read(STUDIES.name).select("nct_id", "overall_status")
    return summaries.with_child_counts(studies, after, *CHILD_TABLES)


def load_strict_rollback(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load pending files, rejecting entire files that violate a constraint and reporting why."""
    loader = _create_loader(spark, data_dir, store, strict=True)
    report = loader.load(loader.landing.data_files()).filter(
        F.col("outcome") != outcomes.KNOWN
    )
    files = report.select("s3_key", "outcome", "records", "repeated_ids", "bad_records")
    sources = loader.store.snapshot().read(STUDY_SOURCES.name)
    return with_row_counts(files, "s3_key", {"studies_won": sources})


def upsert_studies(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Upsert pending records into `studies` and return each study with its merge action."""
    before, incoming = _prepare_pending_studies(spark, data_dir, *STUDY_COLUMNS)
    rows = build_study_rows(
        incoming, before.read(STUDIES.name), loaded_at or datetime.now(UTC)
    )
    after = before.merge({STUDIES.name: rows}, incoming).commit()
    merged = after.read(STUDIES.name).join(
        rows.select("nct_id", "action"), "nct_id", "left"
    )
    return merged.fillna("kept", ["action"])


def replace_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace pending studies' rows in the eight child tables and report row counts per table."""
    table_names = [table.name for table in CHILD_TABLES]
    before, incoming = _prepare_pending_studies(spark, data_dir, *table_names)
    rows_by_table = {
        table.name: explode_child_rows(incoming, table) for table in CHILD_TABLES
    }
    after = before.merge(rows_by_table, incoming).commit()
    return summaries.count_rows_by_table(
        table_names,
        rows_before=before.read,
        rows_deleted=lambda name: before.read(name).join(
            incoming, "nct_id", "left_semi"
        ),
        rows_inserted=rows_by_table.get,
        rows_after=after.read,
    )


def replace_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace pending studies' rows in `study_locations` and flag the reloaded rows."""
    before, incoming = _prepare_pending_studies(spark, data_dir, LOCATIONS.name)
    after = before.merge(
        {LOCATIONS.name: explode_child_rows(incoming, LOCATIONS)}, incoming
    ).commit()
    reloaded = incoming.select("nct_id", F.lit(True).alias("reloaded"))
    return (
        after.read(LOCATIONS.name)
        .join(reloaded, "nct_id", "left")
        .fillna(False, ["reloaded"])
    )


def ledger_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending landing files in load order without reading their contents."""
    dataset = Dataset(spark, data_dir)
    return ledger.list_pending_files(
        dataset.read("landing_lines"), dataset.read(LEDGER.name)
    )


def ledger_mark(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Update the ledger as a forced load would and return each entry with its merge action."""
    dataset = Dataset(spark, data_dir)
    before = attach_store(dataset).snapshot()
    loaded_files = count_lines_by_file(get_line_kinds(dataset.landing_lines())).filter(
        "has_json"
    )
    flagged_files = materialize(
        ledger.with_known_flag(loaded_files, before.read(LEDGER.name))
    )
    uncommitted = ledger.mark_loaded(
        before, flagged_files, loaded_at or datetime.now(UTC)
    )
    after = uncommitted.compact([LEDGER.name]).commit()
    action = (
        F.when(F.col("known"), "updated")
        .when(~F.col("known"), "inserted")
        .otherwise("kept")
    )
    entries = after.read(LEDGER.name).join(flagged_files, "s3_key", "left")
    return entries.select(*LEDGER.columns, action.alias("action"))


def load_report_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a load would skip and upsert, per run and overall, without writing to a store."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.landing()
    with Scratch(spark) as scratch:
        flagged_files = ledger.with_known_flag(
            landing.data_files(), dataset.read(LEDGER.name)
        )
        files = scratch.materialize(flagged_files)
        counts = count_lines_by_file(
            get_line_kinds(landing.lines_of(files.filter("NOT known")))
        )
        return outcomes.build_run_report(
            materialize(outcomes.get_file_outcomes(files, counts))
        )


def _create_loader(
    spark: SparkSession, data_dir: str, store: str | None, **options: bool
) -> Loader:
    dataset = Dataset(spark, data_dir)
    return Loader(attach_store(dataset, store), dataset.landing(), **options)


def _prepare_pending_studies(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[Snapshot, DataFrame]:
    """Return a new store's snapshot and the given columns of each study's latest pending record."""
    dataset = Dataset(spark, data_dir)
    snapshot = attach_store(dataset).snapshot()
    with Scratch(spark) as scratch:
        lines = ledger.read_pending_lines(
            dataset.landing(), snapshot.read(LEDGER.name), scratch
        )
        return snapshot, materialize(get_latest_studies(lines, columns))
