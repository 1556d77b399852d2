"""Compare each job with its reference SQL on full, corrupted and empty tables and on real files."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from studydock import examples, sqltext
from studydock.cli import discover_jobs, collect_jobs
from studydock.load.loader import NoDataFiles
from studydock.reports.catalog import REPORT_NAMES
from tests.build import write_dataset
from tests.compare import assert_matches_sql, connect
from tests.damage import write_corrupted_dataset

JOBS = discover_jobs() | collect_jobs(examples)
ORDERED_JOBS = {*REPORT_NAMES, "completion_years"}
FILE_DEPENDENT_JOBS = {"load_all_files", "load_run", "load_first_backfill"}


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["as given", "damaged"])
def data(request, spark, medium_data, tmp_path_factory):
    if request.param == "as given":
        return medium_data
    return write_corrupted_dataset(
        medium_data, tmp_path_factory.mktemp("damaged"), seed=1
    )


def start_jobs_concurrently(request, spark, data_dir: str):
    """Submit the selected tests' jobs concurrently, since a single job leaves most cores idle."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(JOBS[name], spark, data_dir) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def runs(request, spark, data):
    yield from start_jobs_concurrently(request, spark, data)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_data):
    yield from start_jobs_concurrently(request, spark, empty_data)


@pytest.mark.parametrize("name", [name for name in JOBS if sqltext.has_statement(name)])
def test_job_matches_reference_sql(runs, data, name):
    assert_matches_sql(
        runs[name].result(), data, sqltext.build_statement(name), name in ORDERED_JOBS
    )


@pytest.fixture(scope="module")
def data_with_real_files(small_data, tmp_path_factory):
    """Copy the small dataset, replacing the landing_lines table with the files it represents."""
    data_dir = tmp_path_factory.mktemp("files") / "data"
    shutil.copytree(
        small_data, data_dir, ignore=shutil.ignore_patterns("landing_lines.parquet")
    )
    data_dir.chmod(0o755)
    files = connect(small_data).sql(
        """SELECT s3_key, string_agg(line || chr(10), '' ORDER BY line_no), epoch(max(landed_at))
        FROM (SELECT DISTINCT * FROM landing_lines) GROUP BY s3_key"""
    )
    for key, text, landed_at in files.fetchall():
        path = data_dir / "landing" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (landed_at, landed_at))
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "scan_landing_files",
        "quarantine_bad_lines",
        "manifest_reconciliation",
        "load_all_files",
        "load_run",
        "load_file",
        "load_strict_rollback",
        "stream_ingest_files",
        "stream_landing_health",
        "finalize_landed_runs",
    ],
)
def test_job_matches_reference_sql_on_real_files(
    spark, small_data, data_with_real_files, name
):
    assert_matches_sql(
        JOBS[name](spark, data_with_real_files),
        small_data,
        sqltext.build_statement(name),
    )


@pytest.mark.parametrize("name", sorted(FILE_DEPENDENT_JOBS))
def test_load_fails_without_data_files(spark, empty_data, name):
    with pytest.raises(NoDataFiles):
        JOBS[name](spark, empty_data)
