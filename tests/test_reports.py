"""Tests for report filters, report edge cases and the report service."""

import json
from datetime import date
from statistics import median

import pytest

from studydock import examples, sqltext
from studydock.reports import dashboards, jobs
from studydock.reports.catalog import REPORT_NAMES, UnknownReport, run_report
from studydock.reports.filters import DurationFilters
from studydock.sources.tables import Dataset
from studydock.store.studies import attach_store, delete_studies
from tests.build import NOON, multiset, rows, study, write_dataset
from tests.compare import assert_matches_sql

STUDIES = [
    study(
        "a", 0, healthy_volunteers=True, brief_title="\N{PILL}" * 71, enrollment_count=0
    ),
    study(
        "b",
        179,
        healthy_volunteers=False,
        lead_sponsor_class="UNKNOWN",
        enrollment_count=10,
    ),
    study("c", 180, brief_title="", lead_sponsor_class="", enrollment_count=-3),
    study(
        "d", 365, healthy_volunteers=False, brief_title="x" * 70, enrollment_count=999
    ),
    study("e", 1825, healthy_volunteers=True, enrollment_count=1000),
    study("f", 400, start_date=date(1985, 1, 1)),
    study("backwards", -1),
    study("open", None),
    study("stopped", 50, "TERMINATED"),
    study("unknown", 50, None),
]
SITES = {
    "a": ["X", "X", None],
    "b": ["X", "Y"],
    "c": ["X", ""],
    "d": ["x"],
    "orphan": ["X", "Z"],
}

# (request filters, expected durations of the matching studies)
FILTER_CASES = [
    ({}, [0, 179, 180, 365, 1825, 400]),
    ([], [0, 179, 180, 365, 1825, 400]),
    (
        {"year": 0, "country": "", "healthy_volunteers": "false"},
        [0, 179, 180, 365, 1825, 400],
    ),
    ({"year": 2020.0, "multicountry": 1, "country": 7}, [0, 179, 180, 365, 1825, 400]),
    ({"year": True}, [0, 179, 180, 365, 1825, 400]),
    ({"year": 2020}, [0, 179, 180, 365]),
    ({"year": "0000000000001986"}, [400]),
    ({"year": "0"}, []),
    ({"year": -5}, []),
    ({"year": "9" * 30}, []),
    ({"year": 10**25}, []),
    ({"healthy_volunteers": False}, [179, 365]),
    ({"country": "X", "year": ""}, [0, 179, 180]),
    ({"country": "Z"}, []),
    ({"country": "x", "multicountry": True}, [179, 180]),
    ({"year": "2020", "healthy_volunteers": False, "country": "X"}, [179]),
]


def request(request_id: int, body, method="POST", query_param=None) -> tuple:
    text = json.dumps(body) if isinstance(body, dict) else body
    return (request_id, NOON, method, query_param, text)


def summarize_durations(days: list[int]) -> tuple:
    if not days:
        return (0, None, None, None, None)
    return (
        len(days),
        int(sum(days) / len(days) + 0.5),
        median(days),
        min(days),
        max(days),
    )


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    requests = [
        request(request_id, {"query": "duration_summary", "filters": filters}, "Post")
        for request_id, (filters, _) in enumerate(
            [*FILTER_CASES, ({"year": " 2020"}, None)]
        )
    ]
    return write_dataset(
        tmp_path_factory.mktemp("reports"),
        studies=STUDIES,
        study_locations=[
            {"nct_id": nct_id, "country": country}
            for nct_id in SITES
            for country in SITES[nct_id]
        ],
        query_requests=[
            *requests,
            requests[0],
            request(99, None, "GET", "duration_summary"),
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        *REPORT_NAMES,
        "report_recent",
        "report_longest",
        "duration_filter_cube",
        "duration_dashboard",
    ],
)
def test_reports_match_sql_on_edge_cases(spark, data, name):
    job = getattr(examples, name, None) or getattr(jobs, name)
    assert_matches_sql(job(spark, data), data, sqltext.build_statement(name))


@pytest.mark.parametrize(("filters", "days"), FILTER_CASES)
def test_duration_summary_applies_request_filters(spark, data, filters, days):
    parsed_filters = DurationFilters.from_request(filters)
    assert rows(
        run_report(Dataset(spark, data), "duration_summary", parsed_filters)
    ) == multiset(summarize_durations(days))


def test_batched_requests_match_single_request_results(spark, data):
    assert rows(jobs.answer_duration_requests(spark, data)) == multiset(
        *((i, *summarize_durations(days)) for i, (_, days) in enumerate(FILTER_CASES))
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("duration_histogram", ["bucket", "count", "sort_key"]),
        ("duration_by_year", ["string(year)", "studies", "avg_duration_days"]),
        ("duration_by_sponsor", ["sponsor_class", "studies", "avg_duration_days"]),
        (
            "duration_studies",
            ["nct_id", "1", "duration_days", "* EXCEPT (nct_id, duration_days)"],
        ),
    ],
)
def test_valid_panel_requests_match_report_output(spark, tmp_path, name, columns):
    filter_sets = [{}, {"country": "X", "year": 2020}, {"country": "Z"}]
    post_requests = [
        request(n, {"query": name, "filters": f}) for n, f in enumerate(filter_sets)
    ]
    data = write_dataset(
        tmp_path,
        studies=STUDIES,
        study_locations=[
            {"nct_id": k, "country": country} for k in SITES for country in SITES[k]
        ],
        query_requests=[
            request(0, {"filters": filter_sets[1]}, "GET", name),
            *post_requests[1:],
        ],
    )
    responses = rows(jobs.answer_panel_requests(spark, data))
    for i, filters in enumerate(filter_sets):
        report_df = run_report(
            Dataset(spark, data), name, DurationFilters.from_request(filters)
        )
        expected = rows(report_df.selectExpr(*columns)) or multiset((None, 0, None))
        num_columns = len(next(iter(expected)))
        assert (
            multiset(*(row[2 : 2 + num_columns] for row in responses if row[0] == i))
            == expected
        )


def test_rejects_non_numeric_year():
    with pytest.raises(ValueError, match="soon"):
        DurationFilters.from_request({"year": "soon"})


def test_builds_filters_from_controls():
    from_controls = DurationFilters.from_controls
    assert from_controls(0, "X", True, True, True) == DurationFilters(multicountry=True)
    assert from_controls(2020, "X", with_volunteers=True) == DurationFilters(
        2020, "X", False, True
    )
    assert from_controls(country="", without_volunteers=True) == DurationFilters(
        healthy_volunteers=False
    )


@pytest.mark.parametrize("name", [None, "", "top_sponsors"])
def test_missing_or_unknown_report_error_lists_available_reports(spark, data, name):
    with pytest.raises(
        UnknownReport, match="countries_completed, duration_by_sponsor"
    ) as exc_info:
        run_report(Dataset(spark, data), name)
    assert len(exc_info.value.available) == 16


def test_routes_requests_to_first_matching_outcome(spark, tmp_path):
    # All requests are synthetic, including the one with a truncated body.
    bad_year = {"filters": {"year": "soon"}}
    cases = [
        (("{", "options", "summary_stats"), ("preflight", 200, None)),
        (('{"query": "su', "POST"), ("invalid_body", 400, None)),
        (("null", "POST"), ("invalid_body", 400, None)),
        ((" ", "POST"), ("invalid_body", 400, None)),
        (("", "POST", "summary_stats"), ("missing_query", 400, None)),
        (({"query": 5}, "POST"), ("missing_query", 400, None)),
        (({"query": "summary_stats"}, "GET", ""), ("missing_query", 400, None)),
        (({"query": "Summary_stats"}, "post"), ("unknown_query", 200, "Summary_stats")),
        (
            ({"query": "duration_studies", **bad_year}, "POST"),
            ("bad_filter", 500, "duration_studies"),
        ),
        (
            ({"query": "summary_stats", **bad_year}, "POST"),
            ("ok", 200, "summary_stats"),
        ),
        ((bad_year, None, "duration_studies"), ("ok", 200, "duration_studies")),
        (("{", "PUT", "top_countries"), ("ok", 200, "top_countries")),
    ]
    requests = [request(i, *args) for i, (args, _) in enumerate(cases)]
    routed_df = jobs.route_requests(
        spark, write_dataset(tmp_path, query_requests=requests * 2)
    )
    assert rows(routed_df) == multiset(
        *((i, *expected) for i, (_, expected) in enumerate(cases))
    )


def test_dashboard_snapshot_is_isolated_from_later_commits(spark, data, tmp_path):
    snapshot = attach_store(Dataset(spark, data), tmp_path / "store").snapshot()
    delete_studies(snapshot, snapshot.read("studies")).commit()
    panels_df = dashboards.overview(snapshot, str(tmp_path / "panels"))
    assert ("cards", "total_studies", len(STUDIES)) in rows(panels_df)
    output_names = {path.name for path in (tmp_path / "panels").iterdir()}
    assert output_names == {"cards", "recent", *dashboards.OVERVIEW_PANELS}


def test_duration_dashboard_controls_ignore_active_filters(spark, data, tmp_path):
    dashboards.duration(Dataset(spark, data), str(tmp_path), DurationFilters(year=1986))
    assert rows(spark.read.json(str(tmp_path / "longest")), "nct_id") == multiset(
        ("f",)
    )
    assert rows(spark.read.json(str(tmp_path / "year_control"))) == multiset(
        (2024,), (2020,)
    )
    assert spark.read.json(str(tmp_path / "country_control")).count() == 4
