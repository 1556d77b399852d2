"""End-to-end CLI tests, from store creation to reporting."""

import json

import pytest

from studydock.cli import main
from tests.build import to_json_line, record


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> list[dict]:
        main([str(arg) for arg in args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_create_load_delete_and_report(run, tmp_path):
    page_path = tmp_path / "landing/registry/raw/r1/page_0001.ndjson"
    page_path.parent.mkdir(parents=True)
    page_path.write_text("\n".join(to_json_line(record(nct_id)) for nct_id in "ABC"))
    (tmp_path / "ids.txt").write_text("B\n")
    store_args = ("--store", tmp_path / "store")

    assert {row["row_count"] for row in run("create", *store_args)} == {0}
    load_results = run(
        "load", "run", "--run-id", "r1", "--landing", tmp_path / "landing", *store_args
    )
    assert [(row["status"], row["studies_upserted"]) for row in load_results] == [
        ("ok", 3)
    ]
    assert run("delete", tmp_path / "ids.txt", *store_args)
    assert run("report", "status_breakdown", *store_args) == [
        {"label": "RECRUITING", "value": 2}
    ]
    assert (
        run("report", "summary_stats", "--version", 2, *store_args)[0]["total_studies"]
        == 3
    )
    assert [(row["nct_id"], row["change"]) for row in run("diff", 2, *store_args)] == [
        ("B", "removed")
    ]


def test_finalize_lists_existing_files_and_is_idempotent(run, tmp_path, caplog):
    run_dir = tmp_path / "registry/raw/r1"
    run_dir.mkdir(parents=True)
    (run_dir / "page_0002.ndjson").touch()
    (run_dir / "manifest.json").write_text(
        '{"query_filter": "kept", "files": ["lost.ndjson"]}'
    )
    for _ in range(2):
        (result,) = run("finalize", "--landing", tmp_path, "--bucket", "given")
        manifest = json.loads((run_dir / "manifest.json").read_text())
        assert (
            result["files"] == manifest["files"] == ["registry/raw/r1/page_0002.ndjson"]
        )
        assert (len(manifest), manifest["query_filter"], manifest["s3_bucket"]) == (
            11,
            "kept",
            "given",
        )
    assert "Run r1: it has files but no record" in caplog.text


def test_job_filters_are_optional_and_rejected_when_unsupported(
    run, small_data, capsys
):
    assert run("job", "duration_by_year", small_data, "--country", "Nowhere") == []
    yearly_rows = run("job", "duration_by_year", small_data)
    assert yearly_rows[:1] == run(
        "job", "duration_by_year", small_data, "--year", yearly_rows[0]["year"]
    )
    with pytest.raises(SystemExit):
        run("job", "top_countries", small_data, "--year", 2020)
    assert "takes no filters" in capsys.readouterr().err


def test_job_saves_result_as_parquet(run, spark, small_data, tmp_path):
    assert run("job", "top_countries", small_data, "--save", tmp_path / "top") == []
    assert spark.read.parquet(str(tmp_path / "top")).count() == 15


def test_missing_store_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("report", "summary_stats", "--store", tmp_path)
    assert exc_info.value.code == 1
    assert "There is no store" in capsys.readouterr().err
