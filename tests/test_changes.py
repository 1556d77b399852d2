"""Tests for store snapshot diffs and schema drift in landed records."""

import json
from collections import Counter, defaultdict
from decimal import Decimal

from studydock import sqltext
from studydock.plans.jobs import store_version_diff
from studydock.quality import drift
from studydock.quality.jobs import record_schema_drift
from studydock.sources.tables import Dataset
from studydock.store.changes import diff_snapshots
from studydock.store.jobs import delete_studies_cascade
from studydock.store.studies import attach_store
from tests.build import (
    multiset,
    make_landing_rows,
    make_df,
    landed,
    record,
    rows,
    study,
    write_dataset,
)
from tests.compare import connect

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def test_version_diff_reports_only_changed_rows(spark, tmp_path):
    def make_study_row(nct_id: str, status="RECRUITING") -> dict:
        return {"nct_id": nct_id, "overall_status": status, "has_results": False}

    sites = {"same": "AB", "moved": "AAAB", "off": "C", "orphan": "D"}
    locations_module = {"locations": [{"geoPoint": {"lat": 0, "lon": -1.5}}]}
    data = write_dataset(
        tmp_path,
        studies=[
            make_study_row("same"),
            make_study_row("moved") | {"acronym": ""},
            make_study_row("off", "WITHDRAWN"),
        ],
        study_locations=[
            {"nct_id": nct_id, "country": country}
            for nct_id, countries in sites.items()
            for country in countries
        ],
        landing_lines=make_landing_rows(
            "p.ndjson",
            record("same", sites="BA"),
            record("moved", "COMPLETED", "ABB"),
            record("new", contactsLocationsModule=locations_module),
            record("never", "WITHDRAWN", "A"),
        ),
    )
    diff_df = store_version_diff(spark, data)
    assert rows(diff_df.drop("old_values", "new_values")) == multiset(
        ("studies", "moved", "changed", 1, ("acronym", "overall_status")),
        ("studies", "new", "added", 1, ()),
        ("studies", "off", "removed", 1, ()),
        ("study_locations", "moved", "removed", 2, ()),
        ("study_locations", "moved", "added", 1, ()),
        ("study_locations", "new", "added", 1, ()),
        ("study_locations", "off", "removed", 1, ()),
    )
    values = rows(diff_df.filter("nct_id = 'new'"), "old_values", "new_values")
    assert (None, (*[None] * 6, "0.000000", "-1.500000")) in values
    assert (None, (*[None] * 6, "RECRUITING", *[None] * 35, "false")) in values


def test_diff_snapshots_handles_nulls_and_duplicates_consistently(spark, tmp_path):
    def make_dataset(name: str, studies: list[dict], phases: list[tuple]) -> Dataset:
        return Dataset(
            spark, write_dataset(tmp_path / name, studies=studies, study_phases=phases)
        )

    def collect_changes(old, new) -> Counter:
        return rows(diff_snapshots(old, new).drop("old_values", "new_values"))

    initial = make_dataset(
        "given",
        [
            study("twice"),
            study("twice"),
            study("kept"),
            study("blank", acronym=""),
            study(None),
        ],
        [("twice", None)] * 3
        + [("kept", "PHASE1"), ("blank", "PHASE1"), (None, "PHASE1")],
    )
    updated = make_dataset(
        "later",
        [study("twice"), study("blank"), study(None, acronym="X")],
        [("twice", None), ("twice", ""), ("blank", "PHASE1")],
    )
    old = attach_store(initial, tmp_path / "store").snapshot()
    upsert_dfs = {name: updated.read(name) for name in ("studies", "study_phases")}
    new = old.upsert(upsert_dfs, upsert_dfs["studies"].select("nct_id")).commit()
    partially_compacted = new.compact(["study_phases"]).commit()

    def build_expected_changes(removed: str, added: str) -> Counter:
        return multiset(
            ("studies", "twice", removed, 1, ()),
            ("studies", "blank", "changed", 1, ("acronym",)),
            ("study_phases", "twice", removed, 2, ()),
            ("study_phases", "twice", added, 1, ()),
        )

    for snapshots in [(old, new), (old, partially_compacted), (initial, new)]:
        assert collect_changes(*snapshots) == build_expected_changes("removed", "added")
    assert collect_changes(new, old) == build_expected_changes("added", "removed")
    assert not collect_changes(new, new)


def test_deleting_unknown_study_id_is_noop(spark, tmp_path):
    data = write_dataset(tmp_path, study_phases=[("orphan", "PHASE1")])
    result = delete_studies_cascade(
        spark, data, make_df(spark, "nct_id string", [("orphan",)])
    )
    assert ("study_phases", 0, 1) in rows(result)


def iter_json_fields(value, path=None):
    if path is not None:
        yield path, JSON_TYPES.get(type(value), "number")
    for key, child in value.items() if isinstance(value, dict) else ():
        yield from iter_json_fields(child, key if path is None else f"{path}.{key}")
    for child in value if isinstance(value, list) else ():
        yield from iter_json_fields(child, f"{path}[]")


def build_expected_inventory(lines) -> Counter:
    """Build the expected field inventory from (key, line) pairs in plain Python."""
    counts_by_field = defaultdict(list)
    for key, line in lines:
        for field, count in Counter(
            iter_json_fields(json.loads(line, parse_float=Decimal))
        ).items():
            counts_by_field[field].append((key, count))
    type_counts = Counter(
        path for path, json_type in counts_by_field if json_type != "null"
    )
    return multiset(
        *(
            (
                path,
                json_type,
                sum(n for _, n in occurrences),
                len(occurrences),
                min(occurrences)[0],
                max(occurrences)[0],
                json_type != "null" and type_counts[path] > 1,
            )
            for (path, json_type), occurrences in counts_by_field.items()
        )
    )


def test_field_inventory_matches_python_reference(spark, medium_data):
    lines = (
        connect(medium_data)
        .sql(sqltext.build_statement("data_lines"))
        .filter("kind = 'record'")
    )
    expected = build_expected_inventory(lines.select("s3_key, doc").fetchall())
    assert rows(record_schema_drift(spark, medium_data)) == expected


def test_field_inventory_includes_unusual_keys_and_deeply_nested_values(spark):
    deeply_nested = json.loads("[" * 25 + '{"end": null}' + "]" * 25)
    edge_case_fields = {
        "": {"": []},
        "a.b": 1.5,
        "a": {"b": "1"},
        "mixed": [1, 1, "x", None, [True], {}],
        "deep": deeply_nested,
    }
    lines = make_landing_rows(
        "p.ndjson", record("A", top=edge_case_fields), record("B")
    )
    inventory_df = drift.build_field_inventory(landed(spark, lines, lines))
    assert rows(inventory_df) == build_expected_inventory(
        (key, line) for key, _, line, _ in lines
    )


def test_field_inventory_materializes_only_aggregated_rows(
    spark, scratch_rows, many_partitions
):
    large_record = record("A", sites=["Orvenia"] * 200)
    lines = [
        line
        for key in "bca"
        for line in make_landing_rows(f"{key}.ndjson", *[large_record] * 5)
    ]
    expected = build_expected_inventory((key, line) for key, _, line, _ in lines)
    assert rows(drift.build_field_inventory(landed(spark, lines, lines))) == expected
    assert sum(scratch_rows) == len(expected)


def test_field_inventory_handles_numeric_overflow_and_duplicate_keys(spark):
    # Synthetic fields that JSON parsers often handle inconsistently.
    json_prefix = (
        r'{"big": [1e999, -2.5E+999, "Infinity", "\"12"], "k12": 1, "k12": "x", '
    )
    lines = make_landing_rows("p.ndjson", json_prefix + json.dumps(record("A"))[1:])
    inventory_df = drift.build_field_inventory(landed(spark, lines))
    assert rows(inventory_df) == build_expected_inventory(
        (key, line) for key, _, line, _ in lines
    )
