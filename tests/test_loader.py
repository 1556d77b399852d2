"""Tests for loading files into a store. All corrupted lines are synthetic test data."""

from dataclasses import replace
from datetime import timedelta

import pytest

from studydock.load import outcomes
from studydock.load.loader import Loader, NoDataFiles
from studydock.load.staging import DedupOrder
from studydock.sources.filesystem import Folder
from studydock.sources.landing import LandingFolder, LandingTable
from studydock.sources.tables import Dataset
from studydock.store.studies import attach_store
from tests.build import (
    NOON,
    to_json_line,
    multiset,
    make_landing_rows,
    landed,
    record,
    rows,
    write_dataset,
)

EARLIER = NOON - timedelta(days=30)
KNOWN, FIRST, SECOND = (
    f"raw/{run_id}/page_0001.ndjson" for run_id in ("r0", "r1", "r2")
)
KEYLESS = "raw/r2/page_0002.ndjson"
NO_JSON = "raw/r2/page_0003.ndjson"

FILES = (
    make_landing_rows(KNOWN, record("kept", "FROM_KNOWN_FILE")),
    make_landing_rows(
        FIRST, record("shrinks", "OLD", "ABC"), record("new", "ONE", "A"), "bad{"
    ),
    make_landing_rows(
        SECOND, record("shrinks", "MID", "AB"), record("shrinks", "LAST", "Z")
    ),
    make_landing_rows(KEYLESS, "null"),
    make_landing_rows(NO_JSON, "", "<html>"),
    make_landing_rows("raw/r3/manifest.json", record("never")),
)


@pytest.fixture
def loader(spark, tmp_path) -> Loader:
    data_dir = write_dataset(
        tmp_path / "data",
        studies=[
            {"nct_id": "kept", "overall_status": "STORED", "updated_at": EARLIER},
            {"nct_id": "shrinks", "brief_title": "gone", "created_at": EARLIER},
        ],
        study_locations=[
            {"nct_id": nct_id, "country": "S"}
            for nct_id in ("kept", "shrinks", "shrinks")
        ],
        processed_files=[(KNOWN, None, EARLIER)],
    )
    store = attach_store(Dataset(spark, data_dir), tmp_path / "store")
    return Loader(store, LandingTable(landed(spark, *FILES, FILES[2])), loaded_at=NOON)


def stored(loader: Loader, table: str, *columns: str):
    return rows(loader.store.snapshot().read(table), *columns)


def assert_fully_loaded(loader: Loader) -> None:
    columns = ("nct_id", "overall_status", "brief_title", "created_at", "updated_at")
    assert stored(loader, "studies", *columns) == multiset(
        ("kept", "STORED", None, None, EARLIER),
        ("shrinks", "LAST", None, EARLIER, NOON),
        ("new", "ONE", None, NOON, NOON),
    )
    assert stored(loader, "study_locations", "nct_id", "country") == multiset(
        ("kept", "S"), ("shrinks", "Z"), ("new", "A")
    )
    assert stored(loader, "processed_files") == multiset(
        (KNOWN, None, EARLIER), (FIRST, 2, NOON), (SECOND, 2, NOON), (KEYLESS, 0, NOON)
    )


def test_load_upserts_studies_replaces_child_rows_and_warns_on_invalid_lines(
    loader, caplog
):
    assert rows(
        outcomes.build_file_report(loader.run("all", prefix="raw"))
    ) == multiset(
        (KNOWN, "skipped", "Already processed", None),
        (FIRST, "ok", None, 2),
        (SECOND, "ok", None, 2),
        (KEYLESS, "ok", None, 0),
        (NO_JSON, "skipped", "Empty file", None),
    )
    assert_fully_loaded(loader)
    assert "Skipping 3 lines" in caplog.text

    version = loader.store.version()
    assert (
        outcomes.build_file_report(loader.run("all")).filter("status = 'ok'").isEmpty()
    )
    assert loader.store.version() == version


def test_rerun_recovers_from_interruption_before_files_are_marked_processed(loader):
    loader.store_data(loader.landing.data_files())
    assert stored(loader, "processed_files", "s3_key") == multiset((KNOWN,))
    loader.run("all")
    assert_fully_loaded(loader)


def test_incremental_load_by_run_matches_full_load(loader):
    assert rows(loader.run("run", run_id="r1", prefix="raw/"), "s3_key") == multiset(
        (FIRST,)
    )
    assert stored(loader, "studies", "overall_status") == multiset(
        ("STORED",), ("OLD",), ("ONE",)
    )
    loader.run("run", run_id="r2")
    assert_fully_loaded(loader)


def test_processed_file_reloads_only_when_forced_and_is_recorded_once(loader):
    assert rows(loader.run("file", key=KNOWN), "outcome") == multiset((outcomes.KNOWN,))
    replace(loader, force=True).run("file", key=KNOWN)
    studies = stored(
        loader, "studies", "nct_id", "overall_status", "created_at", "updated_at"
    )
    assert ("kept", "FROM_KNOWN_FILE", None, NOON) in studies
    assert stored(loader, "study_locations", "nct_id") == multiset(
        ("shrinks",), ("shrinks",)
    )
    assert stored(loader, "processed_files") == multiset((KNOWN, 1, NOON))


def test_skips_non_ndjson_file(loader):
    report = outcomes.build_file_report(loader.run("file", key="raw/r3/manifest.json"))
    assert rows(report, "status", "reason") == multiset(
        ("skipped", "Not an NDJSON file")
    )
    assert loader.store.version() == 1


@pytest.mark.parametrize(
    ("arguments", "error", "message"),
    [
        ({"action": "everything"}, ValueError, "Unknown action"),
        ({"action": "file"}, ValueError, "'key'"),
        ({"action": "run"}, ValueError, "'run_id'"),
        ({"action": "run", "run_id": "r3"}, NoDataFiles, "r3"),
        ({"action": "file", "key": "raw/absent.ndjson"}, NoDataFiles, "absent"),
        ({"action": "all", "prefix": "ra"}, NoDataFiles, "ra/"),
    ],
)
def test_rejects_invalid_requests(loader, arguments, error, message):
    with pytest.raises(error, match=message):
        loader.run(**arguments)


def test_strict_load_rolls_back_invalid_files_and_continues(spark, loader):
    def enrollment_fields(count):
        return {"designModule": {"enrollmentInfo": {"count": count}}}

    def location_fields(lon):
        return {
            "contactsLocationsModule": {"locations": [{}, {"geoPoint": {"lon": lon}}]}
        }

    files = (
        make_landing_rows(
            "1.ndjson",
            record("a", "GOOD", **enrollment_fields(None), **location_fields("far")),
            "bad{",
            "[]",
        ),
        make_landing_rows(
            "2.ndjson",
            record("a", "TWICE"),
            record("a", "TWICE"),
            record("b", sites="X"),
        ),
        make_landing_rows(
            "3.ndjson",
            record("a", **enrollment_fields("many")),
            record("c", **enrollment_fields(2**31)),
        ),
        make_landing_rows("4.ndjson", record("d", **location_fields(-999.9999995))),
        make_landing_rows(
            "5.ndjson",
            record("e", "EDGE", **location_fields(999.9999994)),
            record("", **enrollment_fields("")),
        ),
        make_landing_rows("6.ndjson", "bad{"),
    )
    strict_loader = replace(
        loader, landing=LandingTable(landed(spark, *files, files[0])), strict=True
    )
    assert rows(
        strict_loader.run("all"), "s3_key", "outcome", "repeated_ids", "bad_records"
    ) == multiset(
        ("1.ndjson", "committed", 0, 0),
        ("2.ndjson", "rolled_back", 1, 0),
        ("3.ndjson", "rolled_back", 0, 2),
        ("4.ndjson", "rolled_back", 0, 1),
        ("5.ndjson", "committed", 0, 0),
        ("6.ndjson", "empty", 0, 0),
    )
    assert stored(loader, "studies", "nct_id", "overall_status") == multiset(
        ("kept", "STORED"), ("shrinks", None), ("a", "GOOD"), ("e", "EDGE")
    )
    assert ("b",) not in stored(loader, "study_locations", "nct_id")
    assert stored(loader, "processed_files", "s3_key") == multiset(
        (KNOWN,), ("1.ndjson",), ("5.ndjson",)
    )


@pytest.mark.parametrize(
    ("order", "winner"), [(DedupOrder.KEY, "9999"), (DedupOrder.PAGE, "10000")]
)
def test_page_order_is_numeric_and_key_order_is_lexicographic(
    spark, loader, order, winner
):
    files = (
        make_landing_rows(f"raw/r/page_{page}.ndjson", record("x", page))
        for page in ("9999", "10000")
    )
    replace(loader, landing=LandingTable(landed(spark, *files)), order=order).run("all")
    assert ("x", winner) in stored(loader, "studies", "nct_id", "overall_status")


def test_landing_folder_discovers_empty_and_hidden_files(spark, loader, tmp_path):
    run_dir = tmp_path / "landing/raw/r"
    run_dir.mkdir(parents=True)
    (run_dir / "empty.ndjson").touch()
    for name in ("_page", ".page", "a:b"):
        (run_dir / f"{name}.ndjson").write_text(
            to_json_line(record(name, "HIDDEN")) + "\n"
        )
    loader = replace(loader, landing=LandingFolder(Folder(spark, tmp_path / "landing")))
    empty_file_row = ("raw/r/empty.ndjson", "skipped", "Empty file", None)
    assert rows(
        outcomes.build_file_report(loader.run("file", key=empty_file_row[0]))
    ) == multiset(empty_file_row)
    assert rows(outcomes.build_file_report(loader.run("all"))) == multiset(
        empty_file_row,
        *(
            (f"raw/r/{name}.ndjson", "ok", None, 1)
            for name in ("_page", ".page", "a:b")
        ),
    )
    assert stored(loader, "studies", "overall_status")[("HIDDEN",)] == 3
