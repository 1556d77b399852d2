"""Tests that data quality checks detect injected errors. All invalid input is synthetic."""

import json

from studydock.quality import jobs
from tests.build import multiset, make_landing_rows, record, rows, study, write_dataset


def test_integrity_report_detects_each_violation_type(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        studies=[study("a", -1), study("b", None)],
        study_phases=[("a", "P"), ("a", "P"), ("a", "p"), ("gone", "P")],
        study_locations=[
            {"nct_id": "a", "latitude": 90, "longitude": -180},
            {"nct_id": "a", "latitude": -91},
            {"nct_id": "gone", "longitude": 181},
        ],
        mesh_terms=[
            {"nct_id": "gone", "branch": "other"},
            {"nct_id": "a", "branch": "condition"},
        ],
    )
    report = jobs.store_integrity_report(spark, data_dir)
    assert report.count() == 13
    assert rows(report.filter("violations > 0")) == multiset(
        ("studies", "date_order", 2, 1),
        ("study_phases", "orphan", 4, 1),
        ("study_phases", "repeated_key", 4, 1),
        ("study_locations", "orphan", 3, 1),
        ("study_locations", "coordinate_range", 3, 2),
        ("mesh_terms", "orphan", 2, 1),
    )


def test_field_completeness_distinguishes_long_and_blank_strings(spark, tmp_path):
    titles = [
        None,
        "",
        "\N{EM SPACE}" * 99,
        "x" * 99 + "a",
        "x" * 99 + "b",
        "x" * 99 + "b",
        "x",
        "X",
    ]
    data_dir = write_dataset(
        tmp_path,
        studies=[study(str(n), brief_title=title) for n, title in enumerate(titles)],
    )
    assert ("brief_title", 8, 1, 2, 6, 5 / 8) in rows(
        jobs.field_completeness(spark, data_dir)
    )


def test_reconciles_runs_against_manifests(spark, tmp_path):
    def make_manifest_rows(prefix: str, **fields):
        return make_landing_rows(
            f"{prefix}manifest.json", *json.dumps(fields, indent=2).split("\n")
        )

    files = [
        make_manifest_rows(
            "whole/", files=["whole/1.ndjson"] * 2, total_records_fetched=2
        ),
        make_landing_rows("whole/1.ndjson", "{}", " ", "bad{"),
        make_manifest_rows(
            "off/", files=["off/1.ndjson", "off/2.tmp", "whole/1.ndjson", 5, None]
        ),
        *(
            make_landing_rows(f"off/{name}", "{}")
            for name in ("1.ndjson", "2.tmp", "3.ndjson")
        ),
        make_manifest_rows("", total_records_fetched="0"),
        make_manifest_rows("cut/", files=[], total_records_fetched=0)[:-1],
        make_landing_rows("none/old_manifest.json", "{}"),
    ]
    data_dir = write_dataset(
        tmp_path, landing_lines=[row for file in files * 2 for row in file[::-1]]
    )
    assert rows(jobs.manifest_reconciliation(spark, data_dir)) == multiset(
        ("whole/", "read", 1, 2, 2, 0, 0, True),
        ("off/", "read", 2, 2, None, 2, 1, False),
        ("", "read", 0, 0, None, 0, 0, False),
        ("cut/", "unreadable", 0, 0, None, None, None, False),
        ("none/", "missing", 0, 0, None, None, None, False),
    )


def test_pending_change_report_lists_changed_columns(spark, tmp_path):
    stored_fields = {"overall_status": "RECRUITING", "has_results": False}
    data_dir = write_dataset(
        tmp_path,
        studies=[
            {"nct_id": "same", **stored_fields},
            {"nct_id": "other", "acronym": "", **stored_fields},
        ],
        landing_lines=make_landing_rows(
            "p.ndjson", record("same"), record("other", None), record("new")
        ),
    )
    assert rows(
        jobs.pending_change_report(spark, data_dir).drop("source_key")
    ) == multiset(
        ("same", "unchanged", ()),
        ("other", "changed", ("acronym", "overall_status")),
        ("new", "new", ()),
    )
