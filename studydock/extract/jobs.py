"""Jobs that land, finalize and audit extraction runs.

If no output path is given, a job writes to a new directory under the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock.extract import audits, manifests, pages, repage, runs, scope
from studydock.extract.manifests import Origin
from studydock.functions.keys import DEFAULT_PREFIX, normalize_prefix
from studydock.sources.filesystem import Folder
from studydock.sources.outputs import publish
from studydock.sources.scratch import Scratch
from studydock.sources.tables import Dataset


def extract_land_pages(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write API responses as one NDJSON file per page and return the accepted pages."""
    extraction = pages.build_extraction(Dataset(spark, data_dir).api_pages(), prefix)
    pages.log_warnings(pages.warnings(extraction.taken))
    pages.land_pages(extraction, _resolve_folder(spark, landing))
    return extraction.taken.select(
        "run_id", "page_num", "s3_key", "records", "total_records", "done"
    )


def extract_run_manifest(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    origin: Origin = Origin(),
) -> DataFrame:
    """Write manifests for completed runs and return all finished runs with their files."""
    extraction = pages.build_extraction(Dataset(spark, data_dir).api_pages(), prefix)
    manifests.finalize(extraction, _resolve_folder(spark, landing), origin)
    files = F.sort_array(F.collect_list("s3_key")).alias("files")
    return manifests.summarize_finished_runs(extraction.taken, files)


def extract_resume_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    origin: Origin = Origin(),
) -> DataFrame:
    """Return each run's resume point and write the restart state of unfinished runs as JSON.

    The state includes the run's filter and origin so that it resumes with its original settings.
    """
    extraction = pages.build_extraction(Dataset(spark, data_dir).api_pages(), prefix)
    resume_points = pages.get_resume_points(extraction)
    settings = runs.start(extraction, _resolve_folder(spark, landing), origin).select(
        "run_id", "start_year", "query_filter", "api_base_url", "bucket", "prefix"
    )
    unfinished_runs = resume_points.filter(F.col("action") == "fetch_page").join(
        settings, "run_id"
    )
    publish(unfinished_runs, output or Scratch(spark).path("restart_state"), "json")
    return resume_points


def extract_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_after_page: int = 2,
    output: str | None = None,
    landing: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    origin: Origin = Origin(),
) -> DataFrame:
    """Test recovery: stop all runs after a page, resume from saved state and return final state."""
    landing_dir = _resolve_folder(spark, landing)
    state_dir = _resolve_folder(spark, output)
    with Scratch(spark) as scratch:
        extraction = pages.build_extraction(
            Dataset(spark, data_dir).api_pages(), prefix, scratch
        )
        state = runs.start(extraction, landing_dir, origin)
        state = runs.advance_runs(
            state, extraction, landing_dir, state_dir.path("stopped"), stop_after_page
        )
        state = runs.advance_runs(
            state, extraction, landing_dir, state_dir.path("resumed")
        )
    setting_cols = ("bucket", "prefix", "start_year", "query_filter")
    return state.select(
        "run_id",
        "status",
        *setting_cols,
        "page_num",
        "total_records",
        "files",
        "warnings"
    )


def finalize_landed_runs(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    origin: Origin = Origin(),
) -> DataFrame:
    """Rebuild each landed run's manifest from the files present in its directory."""
    landing_zone = Dataset(spark, data_dir).landing()
    prefix = normalize_prefix(prefix)
    finalized_runs = manifests.rebuild_manifests(
        landing_zone.lines(prefix),
        landing_zone.files(prefix),
        _resolve_folder(spark, landing),
        prefix,
        origin,
    )
    return finalized_runs.selectExpr(
        "run_id",
        "status",
        "files",
        "total_records_fetched",
        "manifest_key",
        "query_filter",
        "bucket AS s3_bucket",
        "api_base_url",
    )


def extract_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's fetched entries that fall outside its phase or start year filter."""
    return audits.audit_scope(
        pages.build_extraction(Dataset(spark, data_dir).api_pages())
    )


def extract_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's throttled, failed and superseded calls, and pagination token mismatches."""
    return audits.summarize_call_health(
        pages.build_extraction(Dataset(spark, data_dir).api_pages())
    )


def repage_latest_records(
    spark: SparkSession,
    data_dir: str,
    page_size: int = repage.MAX_PAGE_SIZE,
    landing: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    origin: Origin = Origin(),
) -> DataFrame:
    """Compact the latest record of each landed study into a new run of full pages."""
    lines = Dataset(spark, data_dir).landing_lines()
    return repage.repaginate(
        lines, _resolve_folder(spark, landing), page_size, prefix, origin=origin
    )


def phase_start_year_cohort(
    spark: SparkSession,
    data_dir: str,
    phase: str = scope.PHASE,
    start_year: int | str | None = None,
) -> DataFrame:
    """Select stored studies by phase and minimum start year. An invalid year is ignored."""
    dataset = Dataset(spark, data_dir)
    return scope.select_cohort(
        dataset.read("studies"), dataset.read("study_phases"), phase, start_year
    )


def _resolve_folder(spark: SparkSession, path: str | None) -> Folder:
    return Folder(spark, path) if path else Scratch(spark)
