"""Tests for parsing and flattening edge cases. All corrupted text is synthetic test data."""

import json
from datetime import date
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from studydock import schemas
from studydock.functions import keys
from studydock.functions.dates import granularity, parse_partial_date
from studydock.records import flatten, lines
from tests.build import multiset, make_landing_rows, make_df, landed, record, rows

KEY = "raw/run/page_0001.ndjson"
GOOD = json.dumps(record("A"))
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"


def nested(spark, *entries):
    return flatten.get_latest_studies(landed(spark, make_landing_rows(KEY, *entries)))


def test_classifies_lines_by_kind(spark):
    expected_kinds = {
        "": "blank",
        f" \t\r{NO_BREAK_SPACE}{LINE_SEPARATOR}": "blank",
        GOOD: "record",
        f"{NO_BREAK_SPACE} {GOOD}\r": "record",
        '{"a": 1, "a": 2, ' + GOOD[1:]: "record",
        GOOD[:-1]: "malformed",
        GOOD + GOOD: "malformed",
        GOOD + ", 1": "malformed",
        GOOD + "]": "malformed",
        '"torn": false}, "rest": 1}': "malformed",
        "1],[2": "malformed",
        "NaN": "malformed",
        "{'a': 1}": "malformed",
        "null": "keyless",
        "12": "keyless",
        '"text"': "keyless",
        f"[{GOOD}]": "keyless",
        '{"protocolSection": []}': "keyless",
        json.dumps(record("")): "keyless",
        json.dumps(record(17)): "keyless",
    }
    classified = lines.classify_lines(
        landed(spark, make_landing_rows(KEY, *expected_kinds))
    )
    assert rows(classified, "line", "kind") == multiset(*expected_kinds.items())


def test_validity_of_truncated_and_spliced_lines_matches_python_json_parser(spark):
    full_line = json.dumps(
        record("A", top={"n": [-0.5, 1e30, 10, {"t": 'é\\"'}, None, True], "o": {}})
    )
    spans = list(combinations(range(len(full_line) + 1), 2))
    variants = {full_line[start:end] for start, end in spans} | {
        full_line[:start] + full_line[end:] for start, end in spans
    }

    def is_json(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    classified = lines.classify_lines(landed(spark, make_landing_rows(KEY, *variants)))
    valid_df = classified.filter(lines.is_kind(lines.RECORD, lines.KEYLESS))
    assert {line for (line,) in rows(valid_df, "line")} == set(
        filter(is_json, variants)
    )


def test_ignores_non_data_files_and_deduplicates_landing_rows(spark):
    data_file = make_landing_rows(KEY, GOOD, " bad{ ", GOOD, "{}", "")
    non_data_files = [
        make_landing_rows(key, GOOD)
        for key in (KEY + ".tmp", KEY.upper(), "raw/run/manifest.json")
    ]
    all_lines = landed(spark, data_file, data_file, *non_data_files)
    assert rows(lines.summarize_files(all_lines)) == multiset((KEY, 5, 1, 1, 1, 2, 1))
    assert rows(lines.get_rejected_lines(all_lines)) == multiset(
        (KEY, 2, "malformed_json", " bad{ "), (KEY, 4, "missing_key", "{}")
    )


def test_parses_partial_dates(spark):
    valid = {
        "2020-02-29": (date(2020, 2, 29), "day"),
        f"{NO_BREAK_SPACE}2020-02\n": (date(2020, 2, 1), "month"),
        "2020": (date(2020, 1, 1), "year"),
        "0001": (date(1, 1, 1), "year"),
    }
    invalid = [
        "2021-02-29",
        "2020-13",
        "2020-00",
        "2020-1-5",
        "0000",
        "0000-01-01",
        "",
        "n/a",
    ]
    invalid += ["2020-01-01T10:00", "20200", "+2020", "\N{FULLWIDTH DIGIT TWO}020"]
    expected = valid | dict.fromkeys(invalid, (None, "invalid"))
    df = make_df(spark, "raw string", [(raw,) for raw in expected])
    assert rows(
        df.select("raw", parse_partial_date("raw"), granularity("raw"))
    ) == multiset(*((raw, *parsed) for raw, parsed in expected.items()))


def test_parses_s3_key_components(spark):
    expected = [
        ("a/b/page_0012.ndjson", "a/b/", "b", 12),
        ("b/page_1234567890.ndjson", "b/", None, None),
        ("page_7.ndjson", "", None, 7),
        ("a//my_page_7.ndjson", "a//", "", None),
    ]
    files = make_df(spark, "s3_key string", [row[:1] for row in expected])
    parsed_df = files.select(
        "s3_key", keys.parent_prefix(), keys.parse_run_id(), keys.parse_page_num()
    )
    assert rows(parsed_df) == multiset(*expected)


def test_type_mismatches_become_null_without_affecting_other_fields(spark):
    entry = record(
        "A",
        identificationModule={
            "nctId": "A",
            "briefTitle": 5,
            "officialTitle": {},
            "acronym": "",
        },
        statusModule={
            "overallStatus": ["COMPLETED"],
            "startDateStruct": {"date": 2020},
        },
        eligibilityModule={"healthyVolunteers": "true", "sex": " ALL "},
        oversightModule={"oversightHasDmc": 1, "isUsExport": False},
        descriptionModule={
            "briefSummary": f"{LINE_SEPARATOR}a b\n",
            "detailedDescription": "\t",
        },
        designModule="none",
    )
    study_row = nested(spark, entry).select(*flatten.STUDY_COLUMNS).first().asDict()
    assert {name: value for name, value in study_row.items() if value is not None} == {
        "acronym": "",
        "sex": " ALL ",
        "is_us_export": False,
        "brief_summary": "a b",
        "has_results": False,
    }


def test_enrollment_must_be_a_32_bit_integer(spark):
    counts = {
        "a": 12,
        "b": -(2**31),
        "c": 2**31,
        "d": 12.0,
        "e": "12",
        "f": True,
        "g": 10**30,
    }
    entries = (
        record(nct_id, designModule={"enrollmentInfo": {"count": n}})
        for nct_id, n in counts.items()
    )
    studies = nested(spark, *entries).filter(F.col("enrollment_count").isNotNull())
    assert rows(studies, "nct_id", "enrollment_count") == multiset(
        ("a", 12), ("b", -(2**31))
    )


def test_has_results_is_false_only_if_absent_or_false(spark):
    values = {"null": None, "true": True, "text": "true"}
    entries = [
        record(name, top={"hasResults": value}) for name, value in values.items()
    ]
    assert rows(
        nested(spark, record("absent"), *entries), "nct_id", "has_results"
    ) == multiset(("absent", False), ("null", None), ("true", True), ("text", None))


def test_multi_megabyte_record_is_not_truncated(spark):
    text = "é" * 10_000_000
    entry = record(
        "A", sites=["X" * 200] * 50_000, descriptionModule={"briefSummary": f" {text} "}
    )
    sizes = nested(spark, entry).select(
        F.length("brief_summary"), F.size("study_locations")
    )
    assert rows(sizes) == multiset((len(text), 50_000))


def test_long_numbers_and_deep_nesting_are_not_classified_as_malformed(spark):
    def with_extra_field(value: str) -> str:
        return '{"extra": ' + value + ", " + GOOD[1:]

    def make_nested_json(levels: int) -> str:
        return '[{"]\\"[":' * levels + '"x"' + "}]" * levels

    expected_kinds = {
        with_extra_field(make_nested_json(501)): "record",
        with_extra_field(
            f"[{make_nested_json(50_000)}, 1, {make_nested_json(600)}]"
        ): "record",
        with_extra_field("1" * 5000): "record",
        make_nested_json(2000): "keyless",
        with_extra_field(make_nested_json(2000).replace('"x"', "x")): "malformed",
        with_extra_field(make_nested_json(2000))[:-1]: "malformed",
        with_extra_field(make_nested_json(2000)) + "]": "malformed",
        f'{make_nested_json(2000)}, "torn": 1': "malformed",
        "[" * 100_000: "malformed",
    }
    classified = lines.classify_lines(
        landed(spark, make_landing_rows(KEY, *expected_kinds))
    )
    assert rows(classified, "line_no", "kind") == multiset(
        *enumerate(expected_kinds.values(), 1)
    )


def test_long_json_keys_are_not_classified_as_malformed(spark):
    def with_key(key: str) -> str:
        return '{"' + key + '" : 1, ' + GOOD[1:]

    long_key = "k" * 60_000
    expected_kinds = {
        with_key(long_key): "record",
        with_key('\\"\\u00e9\U0001f600\\ud83d\\ude00:' * 100_000): "record",
        with_key("k" + "\\ud83d\\ude00" * 50_000): "record",
        '{"' + long_key + '": 1}': "keyless",
        with_key(long_key + "\\x"): "malformed",
        with_key(long_key + "\t"): "malformed",
        with_key(long_key)[:-1]: "malformed",
    }
    classified = lines.classify_lines(
        landed(spark, make_landing_rows(KEY, *expected_kinds))
    )
    assert rows(classified, "line_no", "kind") == multiset(
        *enumerate(expected_kinds.values(), 1)
    )

    entry = record(
        "A",
        top={long_key: 1},
        descriptionModule={"briefSummary": f'{long_key}": "{long_key}'},
    )
    assert rows(nested(spark, entry), "brief_summary") == multiset(
        (f'{long_key}": "{long_key}',)
    )


def test_latest_record_fully_replaces_earlier_versions(spark):
    older = make_landing_rows(
        "raw/a/page_0002.ndjson", record("A", "OLD", ["X"]), record("B", "ONLY")
    )
    newer = make_landing_rows(
        "raw/b/page_0001.ndjson", record("A", "MID", ["Y"]), record("A", None)
    )
    studies = flatten.get_latest_studies(landed(spark, newer, older))
    assert rows(studies, "nct_id", "overall_status") == multiset(
        ("A", None), ("B", "ONLY")
    )
    assert flatten.explode_child_rows(studies, schemas.LOCATIONS).isEmpty()


def test_locations_drop_non_objects_and_round_coordinates(spark):
    sites = [
        None,
        "text",
        {},
        [{"city": "nested"}],
        {"zip": 1234, "geoPoint": {"lat": 5e-7, "lon": -1.0000005}},
        {"zip": "1234", "geoPoint": {"lat": 999.9999995, "lon": 7}},
        {"geoPoint": {"lat": "1.5", "lon": True}},
    ]
    studies = nested(spark, record("A", contactsLocationsModule={"locations": sites}))
    locations = flatten.explode_numbered_child_rows(studies, schemas.LOCATIONS)
    assert rows(locations, "position", "zip", "latitude", "longitude") == multiset(
        (1, None, None, None),
        (2, None, Decimal("0.000001"), Decimal("-1.000001")),
        (3, "1234", None, Decimal(7)),
        (4, None, None, None),
    )


def test_conditions_drop_empty_duplicate_and_non_string_entries(spark):
    studies = nested(
        spark,
        record(
            "A",
            conditionsModule={"conditions": ["a", "", None, "a", "A", "a ", 7, ["b"]]},
        ),
        record("B", conditionsModule={"conditions": "not a list"}),
    )
    assert rows(flatten.explode_child_rows(studies, schemas.CONDITIONS)) == multiset(
        ("A", "a"), ("A", "A"), ("A", "a ")
    )


def test_sponsor_deduplication_keeps_first_occurrence(spark):
    collaborators = [
        {"name": "C"},
        {"name": "L", "class": "Z"},
        {"name": "C", "class": "2"},
        None,
    ]
    collaborators += [{"name": ""}, {"class": "3"}, "D", {"name": "L", "class": "A"}]
    with_lead = {
        "leadSponsor": {"name": "L", "class": "1"},
        "collaborators": collaborators,
    }
    without_lead = {"leadSponsor": None, "collaborators": [{"name": "C"}]}
    studies = nested(
        spark,
        record("A", sponsorCollaboratorsModule=with_lead),
        record("B", sponsorCollaboratorsModule=without_lead),
    )
    assert rows(flatten.explode_child_rows(studies, schemas.SPONSORS)) == multiset(
        ("A", "lead", "L", "1"),
        ("A", "collaborator", "L", "Z"),
        ("A", "collaborator", "C", None),
        ("B", "collaborator", "C", None),
    )


def test_outcome_positions_are_consecutive_across_outcome_types(spark):
    outcomes_module = {
        "otherOutcomes": [{"measure": "o"}],
        "secondaryOutcomes": None,
        "primaryOutcomes": [{"measure": "p"}, None, {"measure": "p"}],
    }
    studies = nested(spark, record("A", outcomesModule=outcomes_module))
    outcomes = flatten.explode_numbered_child_rows(studies, schemas.OUTCOMES)
    assert rows(outcomes, "position", "outcome_type", "measure") == multiset(
        (1, "primary", "p"), (2, "primary", "p"), (3, "other", "o")
    )
