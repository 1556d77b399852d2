"""Tests for extraction runs, landed pages and manifests. API responses and tokens are synthetic."""

import json

import pytest

from studydock import schemas
from studydock.extract import audits, jobs, manifests, pages, runs, scope
from studydock.extract.repage import repaginate
from studydock.load.loader import Loader
from studydock.plans.refresh import filter_incremental_calls, refresh
from studydock.quality.reconcile import manifest_reconciliation
from studydock.records.lines import summarize_files
from studydock.sources.filesystem import Folder
from studydock.sources.landing import LandingFolder, LandingTable
from studydock.sources.tables import Dataset
from studydock.store.studies import create_store
from tests.build import (
    NOON,
    multiset,
    make_landing_rows,
    make_df,
    landed,
    record,
    rows,
    study,
    write_dataset,
)

EDGE_CASE_ENTRIES = [
    {"z": 12.0, "a": "x\ny\N{LINE SEPARATOR}é", "new": [{}]},
    None,
    'a "text"',
    1.0,
    [2.0],
]


def in_phase(nct_id: str, start_date: str | None, phase: str = "PHASE1") -> dict:
    status = {"overallStatus": "FETCHED", "startDateStruct": {"date": start_date}}
    return record(
        nct_id, sites="AB", designModule={"phases": [phase]}, statusModule=status
    )


def make_api_call(
    run_id,
    page_num,
    entries=None,
    next_token=None,
    attempt=1,
    status=200,
    year=None,
    body=None,
):
    body = body or json.dumps(
        {"studies": entries, "nextPageToken": next_token}, indent=1
    )
    return (run_id, page_num, attempt, year, None, NOON, status, body)


API_CALLS = [
    make_api_call("done", 1, [record("superseded")], "t", year="1999"),
    make_api_call(
        "done",
        1,
        [in_phase("A", "2020"), in_phase("B", "2019-12")],
        "t",
        2,
        year=" 2020 ",
    ),
    make_api_call("done", 1, attempt=3, body='{"studies": [{"cut'),
    make_api_call("done", 2, [], "t"),
    make_api_call("done", 3, attempt=1, status=429),
    make_api_call("done", 3, EDGE_CASE_ENTRIES, "t", attempt=2),
    make_api_call("done", 4, [in_phase("A", "2021", "EARLY_PHASE1")], ""),
    make_api_call("done", 5, [record("after the end")]),
    make_api_call("gap", 1, [in_phase("C", None)], "next", year="20x0"),
    make_api_call("gap", 2, body="[]"),
    make_api_call("gap", 3, [record("after the gap")]),
    make_api_call("nothing", 1, {"not": "a list"}, 5),
    make_api_call("failed", 1, status=None),
    make_api_call("failed", 0, [record("before the start")], "t"),
]


@pytest.fixture(scope="module")
def calls(spark):
    return make_df(spark, schemas.API_PAGES.ddl, API_CALLS)


@pytest.fixture
def extraction(calls, monkeypatch):
    monkeypatch.setattr(pages, "PAGES_PER_SLICE", 2)
    return pages.build_extraction(calls, "raw")


def read_directory_files(root) -> dict[str, str]:
    return {
        str(path.relative_to(root)): path.read_text()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_extraction_stops_at_first_gap_or_final_page(extraction):
    assert rows(
        extraction.taken, "run_id", "page_num", "s3_key", "total_records", "done"
    ) == multiset(
        ("done", 1, "raw/done/page_0001.ndjson", 2, False),
        ("done", 2, None, 2, False),
        ("done", 3, "raw/done/page_0003.ndjson", 7, False),
        ("done", 4, "raw/done/page_0004.ndjson", 8, True),
        ("gap", 1, "raw/gap/page_0001.ndjson", 1, False),
        ("nothing", 1, None, 0, True),
    )


def test_resume_points(extraction):
    assert rows(pages.get_resume_points(extraction)) == multiset(
        ("done", "finalize", 5, None, 8, 2),
        ("gap", "fetch_page", 2, "next", 1, 1),
        ("nothing", "finalize", 2, None, 0, 0),
        ("failed", "fetch_page", 1, None, 0, 1),
    )


def test_scope_audit(extraction):
    assert rows(audits.audit_scope(extraction)) == multiset(
        ("done", 2020, 8, 6, 6, 1),
        ("gap", None, 1, 0, 0, 1),
        ("nothing", None, 0, 0, 0, 0),
    )


def test_call_health(extraction):
    # No request sends a page token, so every pair of consecutive accepted pages is a token mismatch.
    assert rows(audits.summarize_call_health(extraction)) == multiset(
        ("done", 8, 6, 1, 0, 0, 1, 1, 3),
        ("gap", 3, 2, 0, 0, 0, 1, 0, 0),
        ("nothing", 1, 1, 0, 0, 0, 0, 0, 0),
        ("failed", 2, 1, 0, 0, 1, 0, 0, 0),
    )


def test_land_pages_preserves_entries_and_is_idempotent(spark, extraction, tmp_path):
    assert pages.land_pages(extraction, Folder(spark, tmp_path)) == 4
    initial_files = read_directory_files(tmp_path)
    lines = initial_files["raw/done/page_0003.ndjson"].removesuffix("\n").split("\n")
    assert repr([json.loads(line) for line in lines]) == repr(EDGE_CASE_ENTRIES)
    pages.land_pages(extraction, Folder(spark, tmp_path))
    assert read_directory_files(tmp_path) == initial_files


def test_finalize_writes_manifests_only_for_completed_runs(spark, extraction, tmp_path):
    assert rows(
        manifests.summarize_finished_runs(extraction.taken), "run_id", "status"
    ) == multiset(("done", "completed"), ("nothing", "failed"))
    origin = manifests.Origin("https://service.example/", "[bucket]")
    assert manifests.finalize(extraction, Folder(spark, tmp_path), origin) == 1
    assert json.loads(read_directory_files(tmp_path)["raw/done/manifest.json"]) == {
        "run_timestamp": "done",
        "phase_filter": "AREA[Phase]Phase1",
        "query_filter": "AREA[Phase]Phase1 AND AREA[StartDate]RANGE[2020-01-01,MAX]",
        "start_year_filter": "2020",
        "api_base_url": "https://service.example/",
        "total_pages": 4,
        "total_records_fetched": 8,
        "s3_bucket": "[bucket]",
        "s3_prefix": "raw/",
        "files": [f"raw/done/page_000{n}.ndjson" for n in (1, 3, 4)],
        "completed_at": "2026-02-01T12:00:00.000000+00:00",
    }


@pytest.mark.parametrize("block", [manifests.LINES_PER_BLOCK, 3, 2])
def test_manifest_parsing_is_independent_of_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(manifests, "LINES_PER_BLOCK", block)
    file_keys = [*(f"page {n % 17}" for n in range(20)), 'a "quoted" name', "", "last"]
    manifest_json = json.dumps(
        {"other": ["x"] * 9, "files": [["nested"] * 9, *file_keys]}, indent=2
    )
    lines_by_key = {
        "whole": manifest_json.split("\n"),
        "cut off": manifest_json.split("\n")[:-4],
        "value on its own line": ['{"a":', '"x",', '"b": 1}'],
        "entries outside a list": ['{"a":', *['"x",'] * 2, '"b": 1}'],
    }
    lines_df = landed(
        spark, *(make_landing_rows(key, *lines) for key, lines in lines_by_key.items())
    )
    assert rows(
        manifests.read_manifests(lines_df), "manifest_key", "s3_key", "readable"
    ) == multiset(
        *(("whole", key, True) for key in {*file_keys, None}),
        ("cut off", None, False),
        ("value on its own line", None, True),
        ("entries outside a list", None, False),
    )


def test_refresh_loads_all_runs_and_is_idempotent(spark, calls, tmp_path):
    store = create_store(spark, tmp_path / "store")
    landing = Folder(spark, tmp_path / "landing")
    assert rows(refresh(calls, landing, store)) == multiset(("FETCHED", 3, 3, 0, 6))
    assert ("A", "EARLY_PHASE1") in rows(store.snapshot().read("study_phases"))
    files = read_directory_files(tmp_path / "landing")
    version = store.version()
    assert rows(refresh(calls, landing, store)) == multiset(("FETCHED", 3, 0, 0, 6))
    assert (read_directory_files(tmp_path / "landing"), store.version()) == (
        files,
        version,
    )


@pytest.mark.parametrize(
    ("year", "matches"),
    [
        (2020, 1),
        (" 2021 ", 0),
        ("2100", 0),
        (None, 2),
        ("", 2),
        ("20x0", 2),
        (1899, 2),
        (2101, 2),
    ],
)
def test_select_cohort_ignores_invalid_start_year(spark, year, matches):
    studies_df = make_df(
        spark,
        schemas.STUDIES.ddl,
        [study("a"), study("b", start_date=None), study("c")],
    )
    phases_df = make_df(
        spark, schemas.PHASES.ddl, [("a", "PHASE1"), ("b", "PHASE1"), ("c", "PHASE2")]
    )
    assert (
        scope.select_cohort(studies_df, phases_df, start_year=year).count() == matches
    )


def test_repaginated_run_is_complete_and_matches_full_load(
    spark, small_data, tmp_path, many_partitions
):
    lines_df = Dataset(spark, small_data).landing_lines()
    compacted = LandingFolder(Folder(spark, tmp_path / "landing"))
    positions = sorted(
        rows(repaginate(lines_df, compacted.root, 7), "nct_id", "page_num", "line_no")
    )
    assert [row[1:] for row in positions] == [
        (n // 7 + 1, n % 7 + 1) for n in range(len(positions))
    ]
    assert rows(
        manifest_reconciliation(compacted.lines()), "lines_landed", "complete"
    ) == multiset((len(positions), True))

    stores = [
        create_store(spark, tmp_path / name) for name in ("from_all", "from_compact")
    ]
    Loader(stores[0], LandingTable(lines_df), loaded_at=NOON).run("all")
    Loader(stores[1], compacted, loaded_at=NOON).run("all")
    for table in schemas.DATA_TABLES:
        original_rows, compacted_rows = (
            rows(store.snapshot().read(table.name)) for store in stores
        )
        assert original_rows and original_rows == compacted_rows


@pytest.mark.parametrize("page_size", [0, 1001])
def test_repaginate_rejects_out_of_range_page_size(
    spark, small_data, tmp_path, page_size
):
    with pytest.raises(ValueError, match="page size"):
        repaginate(
            Dataset(spark, small_data).landing_lines(),
            Folder(spark, tmp_path),
            page_size,
        )


def run_refreshes(spark, base_dir, *call_logs):
    """Refresh a store with each call log and return the landing area and final snapshot."""
    store = create_store(spark, base_dir / "store")
    landing = Folder(spark, base_dir / "landing")
    for log in call_logs:
        refresh(make_df(spark, schemas.API_PAGES.ddl, log), landing, store, "raw")
    return LandingFolder(landing), store.snapshot()


def test_refresh_completes_run_with_very_large_string_field(spark, tmp_path):
    large_record = record("B", descriptionModule={"briefSummary": "x" * 25_000_000})
    log = [
        make_api_call("r", 1, [record("A")], "t"),
        make_api_call("r", 2, [large_record], "t"),
        make_api_call("r", 3, [record("C")]),
    ]
    landing, snapshot = run_refreshes(spark, tmp_path, log)
    assert rows(
        snapshot.read("studies").selectExpr("nct_id", "length(brief_summary)")
    ) == multiset(("A", None), ("B", 25_000_000), ("C", None))
    assert rows(summarize_files(landing.lines()), "records", "malformed") == multiset(
        *[(1, 0)] * 3
    )
    assert (
        json.loads((tmp_path / "landing/raw/r/manifest.json").read_text())[
            "total_pages"
        ]
        == 3
    )


def test_refresh_preserves_raw_json_and_skips_only_invalid_run_ids(
    spark, tmp_path, caplog
):
    entries = [
        '{"a": 0.12345678901234567890123, "b":1e400}',
        '"\\\\"',
        '["\\"],\\u00e9"]',
        "-0.0",
    ]
    body_prefix = '{"studies": [0], "x": {"studies": [1]}, "stud\\u0069es" : ['
    body = body_prefix + " ,\n".join(entries) + "]}"
    run_refreshes(
        spark,
        tmp_path,
        [make_api_call(run_id, 1, body=body) for run_id in ("12:00", "..")],
    )
    landed_files = read_directory_files(tmp_path / "landing")
    assert landed_files.keys() == {
        "raw/12:00/page_0001.ndjson",
        "raw/12:00/manifest.json",
    }
    assert landed_files["raw/12:00/page_0001.ndjson"].splitlines() == entries
    assert "Run ..: page 1 is not landed" in caplog.text


def test_retried_page_is_overwritten_and_reloaded(spark, tmp_path):
    initial_log = [
        make_api_call("r", 1, [record("back", "PAGE 1")], "t"),
        make_api_call(
            "r",
            2,
            [record(nct_id, "FIRST") for nct_id in ("A", "gone", "back", "later")],
            "t",
        ),
        make_api_call("r", 3, [record("later", "PAGE 3")], "t"),
    ]
    retry_call = make_api_call(
        "r",
        2,
        [record(nct_id, "SECOND") for nct_id in ("A", "B", "later")],
        "t",
        attempt=2,
    )
    full_log = [
        *initial_log,
        retry_call,
        make_api_call("r", 4, [record("C", "PAGE 4")]),
    ]
    landing, snapshot = run_refreshes(
        spark, tmp_path, initial_log, full_log, initial_log
    )
    assert rows(snapshot.read("studies"), "nct_id", "overall_status") == multiset(
        ("back", "PAGE 1"),
        ("A", "SECOND"),
        ("B", "SECOND"),
        ("later", "PAGE 3"),
        ("C", "PAGE 4"),
    )
    assert rows(manifest_reconciliation(landing.lines()), "complete") == multiset(
        (True,)
    )


def test_retry_without_next_token_retracts_later_pages(spark, tmp_path):
    initial_log = [
        make_api_call("r", 1, [record("A")], "t"),
        make_api_call("r", 2, [record("B")], "t"),
    ]
    full_log = [*initial_log, make_api_call("r", 1, [], attempt=2)]
    _, snapshot = run_refreshes(spark, tmp_path, initial_log, full_log)
    assert snapshot.read("studies").isEmpty()
    assert run_refreshes(spark, tmp_path, full_log)[1].version == snapshot.version


def test_refresh_parses_call_log_incrementally(spark, tmp_path, capsys):
    initial_log = [
        make_api_call("a", 1, [record("A")]),
        make_api_call("b", 1, [record("B")], "t"),
    ]
    throttled_log = [*initial_log, make_api_call("b", 2, status=429)]
    full_log = [
        *throttled_log,
        make_api_call("b", 2, [record("C")], attempt=2),
        make_api_call("c", 1, [record("D")]),
    ]
    data = write_dataset(tmp_path / "data", api_pages=full_log)
    log_df = spark.read.parquet(Dataset(spark, data).path("api_pages"))

    processed_df = run_refreshes(spark, tmp_path, initial_log, throttled_log)[1].read(
        "call_readings"
    )
    assert rows(
        processed_df, "run_id", "page_num", "records", "next_token"
    ) == multiset(("a", 1, 1, None), ("b", 1, 1, "t"), ("b", 2, None, None))
    incremental_df = filter_incremental_calls(log_df, processed_df)
    assert set(rows(incremental_df, "run_id")) == {("b",), ("c",)}
    incremental_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(run_id,b)" in plan and "Exchange" not in plan

    _, snapshot = run_refreshes(spark, tmp_path, full_log)
    assert rows(snapshot.read("studies"), "nct_id") == multiset(*zip("ABCD"))
    assert (
        json.loads((tmp_path / "landing/raw/b/manifest.json").read_text())[
            "total_pages"
        ]
        == 2
    )
    assert filter_incremental_calls(log_df, snapshot.read("call_readings")).isEmpty()


def test_runs_resume_using_only_saved_state(spark, extraction, tmp_path, caplog):
    landing = Folder(spark, tmp_path / "landing")
    state = runs.start(extraction, landing, manifests.Origin("https://s.example/", "b"))
    state = runs.advance_runs(state, extraction, landing, f"{tmp_path}/1", last_page=1)
    assert ("done", "1999", "t", 2, 2) in rows(
        state, "run_id", "start_year", "page_token", "page_num", "total_records"
    )
    run_dir = tmp_path / "landing/raw/done"
    for name in ("page_0001.ndjson", "stray.ndjson"):
        (run_dir / name).write_text("left alone")

    other_prefix_extraction = pages.build_extraction(extraction.calls, "another/prefix")
    state = runs.advance_runs(state, other_prefix_extraction, landing, f"{tmp_path}/2")
    assert rows(state, "run_id", "status", "files", "warnings") == multiset(
        ("done", "completed", 3, 1),
        ("gap", "open", 1, 1),
        ("nothing", "failed", 0, 0),
        ("failed", "open", 0, 0),
    )
    assert (run_dir / "page_0001.ndjson").read_text() == "left alone"
    manifest = json.loads((run_dir / "manifest.json").read_text())
    assert (manifest["api_base_url"], manifest["s3_bucket"]) == (
        "https://s.example/",
        "b",
    )
    assert manifest["files"][2:] == [
        "raw/done/page_0004.ndjson",
        "raw/done/stray.ndjson",
    ]
    assert caplog.text.count("Run gap: the start year '20x0' is invalid") == 1
    assert caplog.text.count("Run done: page 2 is empty") == 1


def test_resume_state_includes_query_filter_and_origin(spark, tmp_path):
    data = write_dataset(
        tmp_path / "data", api_pages=[make_api_call("r", 1, [{}], "next", year="2021")]
    )
    jobs.extract_resume_points(spark, data, f"{tmp_path}/state", f"{tmp_path}/landing")
    (state,) = spark.read.json(f"{tmp_path}/state").collect()
    assert state.query_filter.endswith("RANGE[2021-01-01,MAX]")
    assert (state.start_year, state.page_token, state.prefix) == (
        "2021",
        "next",
        "registry/raw/",
    )
    assert state.bucket == f"file:{tmp_path}/landing"
