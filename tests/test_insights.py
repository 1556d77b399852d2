"""Tests for analytics edge cases, and for approximate and graph jobs with no SQL reference."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from studydock import sqltext
from studydock.insights import jobs, sponsors
from studydock.operators import overlap, proximity, skew
from studydock.reports.jobs import approx_duration_quantiles
from tests.build import multiset, rows, study, write_dataset
from tests.compare import assert_matches_sql, connect


def test_eligibility_age_ranges(spark, tmp_path):
    expected_by_text = {
        "216 Months": (18.0, False, False),
        "\t65 YEAR ": (65.0, False, True),
        "1461 days": (4.0, True, False),
        "8766 Hours": (1.0, True, False),
        "0 minutes": (0.0, True, False),
        **dict.fromkeys(
            ["N/A", "1.5 Years", "18  Years", "1234567 Days", ""], (None, True, True)
        ),
    }
    data = write_dataset(
        tmp_path,
        studies=[
            study(text, minimum_age=text, maximum_age=text) for text in expected_by_text
        ],
    )
    assert rows(
        jobs.eligibility_age_ranges(spark, data).drop("max_age_years")
    ) == multiset(*((text, *expected) for text, expected in expected_by_text.items()))


@pytest.mark.parametrize(
    "job", [jobs.active_studies_by_month, jobs.duration_survival_curve]
)
def test_timeline_jobs_handle_out_of_range_intervals(spark, tmp_path, job):
    studies = [
        study("before", 30, start_date=date(1989, 11, 20), enrollment_count=1),
        study("into", 31, start_date=date(1989, 12, 1), enrollment_count=2**31 - 1),
        study(
            "across", 30_000, start_date=date(1975, 1, 1), enrollment_count=2**31 - 1
        ),
        study("after", 5, "RECRUITING", start_date=date(2031, 1, 1)),
        study("one day", 0, None),
        study("censored", 31, "TERMINATED"),
        study("never", 9, "WITHDRAWN"),
        study("backwards", -1),
    ]
    data = write_dataset(tmp_path, studies=studies)
    assert_matches_sql(job(spark, data), data, sqltext.build_statement(job.__name__))


def test_competing_studies_match_sql_with_skew_handling(spark, data_root, monkeypatch):
    monkeypatch.setattr(proximity, "MAX_POINTS_PER_AREA", 3)
    monkeypatch.setattr(overlap, "PAIRS_PER_ROW", 0.7 / 32)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    data = str(data_root / "sf0.1")
    result = jobs.competing_studies_nearby(spark, data)
    assert_matches_sql(
        result, data, sqltext.build_statement("competing_studies_nearby")
    )


def site(nct_id: str | None, latitude: float | None, longitude: float = 11) -> dict:
    lat, lon = (
        None if coord is None else Decimal(f"{coord:.6f}")
        for coord in (latitude, longitude)
    )
    return {"nct_id": nct_id, "latitude": lat, "longitude": lon}


def town(data_dir, size: int, spacing: float) -> str:
    """Write `size` upcoming and `size` recruiting single-site studies that share a condition."""
    statuses = ["NOT_YET_RECRUITING", "RECRUITING"] * size
    return write_dataset(
        data_dir,
        studies=[study(str(n), status=status) for n, status in enumerate(statuses)],
        study_conditions=[(str(n), "Cough") for n in range(2 * size)],
        study_locations=[site(str(n), 48 + n * spacing) for n in range(2 * size)],
    )


def test_competing_studies_avoid_redundant_pairing_in_sparse_areas(
    spark, tmp_path, monkeypatch
):
    pair_counts, original_pairs = [], overlap._pairs

    def spy_on_pairs(*args):
        pair_counts.append(original_pairs(*args).count())
        return original_pairs(*args)

    monkeypatch.setattr(overlap, "_pairs", spy_on_pairs)
    result = jobs.competing_studies_nearby(spark, town(tmp_path, 20, spacing=0.001))
    assert rows(result, "rivals") == {(20,): 20}
    assert sum(pair_counts) == 0


def test_competing_studies_avoid_pair_explosion_for_colocated_sites(
    spark, tmp_path, scratch_rows
):
    size = proximity.MAX_POINTS_PER_AREA + 1
    result = jobs.competing_studies_nearby(spark, town(tmp_path, size, spacing=0))
    assert rows(result, "rivals", "nearest_km") == {(size, 0.0): size}
    assert max(scratch_rows) <= 2 * size


@pytest.mark.parametrize("crowded", [False, True])
def test_competing_studies_handle_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, crowded
):
    if crowded:
        # With these thresholds, "twice" matches both through a large group (latitude 48) and pairwise (latitude 20).
        monkeypatch.setattr(proximity, "MAX_POINTS_PER_AREA", 1)
        monkeypatch.setattr(overlap, "PAIRS_PER_ROW", 0.4)
    upcoming_ids = ["own", "own", "both", "unnamed", "unplaced", None]
    recruiting_ids = ["twice", "twice", "both", "far", "nameless", None]
    data = write_dataset(
        tmp_path,
        studies=[
            *(study(nct_id, status="NOT_YET_RECRUITING") for nct_id in upcoming_ids),
            *(study(nct_id, status="RECRUITING") for nct_id in recruiting_ids),
        ],
        study_conditions=[
            *(
                (nct_id, "Cough")
                for nct_id in ("own", "own", "twice", "both", "far", "unplaced", None)
            ),
            *((nct_id, "Fever") for nct_id in ("own", "twice")),
            *((nct_id, None) for nct_id in ("own", "unnamed", "nameless")),
        ],
        study_locations=[
            *(
                site(nct_id, 48)
                for nct_id in ("own", "twice", "both", "unnamed", "nameless", None) * 2
            ),
            *(site(nct_id, 20) for nct_id in ("own", "twice")),
            *(
                site(nct_id, lat, 0)
                for nct_id in ("unplaced", "far")
                for lat in (0, None, 91)
            ),
            site("far", 48.5),
        ],
    )
    assert rows(jobs.competing_studies_nearby(spark, data)) == multiset(
        *((nct_id, 2, 0.0) for nct_id in ("own", "own", "both")),
        *((nct_id, 0, None) for nct_id in ("unnamed", "unplaced", None)),
    )


def test_approx_country_reach_is_within_five_percent(spark, data_root):
    data = str(data_root / "sf0.1")
    exact_counts = connect(data).sql(
        """SELECT country, count(*), count(DISTINCT nct_id), count(DISTINCT facility)
        FROM study_locations WHERE country IS NOT NULL GROUP BY ROLLUP (country)"""
    )
    expected = {country: counts for country, *counts in exact_counts.fetchall()}
    actual = {
        country: counts
        for country, *counts in rows(jobs.approx_country_reach(spark, data))
    }
    assert actual.keys() == expected.keys()
    for country, (site_count, *estimates) in actual.items():
        assert site_count == expected[country][0]
        assert estimates == pytest.approx(expected[country][1:], rel=0.05, abs=2)


def test_approx_duration_quantiles_are_within_one_percent_rank_error(spark, data_root):
    data = str(data_root / "sf0.1")
    timed_studies = connect(data).sql(sqltext.build_statement("timed_studies"))
    durations = dict(
        timed_studies.aggregate("sponsor_class, list(days ORDER BY days)").fetchall()
    )
    actual = rows(approx_duration_quantiles(spark, data))
    assert {row[:2] for row in actual} == {
        (sponsor_class, len(days)) for sponsor_class, days in durations.items()
    }
    for sponsor_class, count, *estimates in actual:
        for quantile, value in zip((0.25, 0.5, 0.75, 0.9), estimates, strict=True):
            min_rank = bisect_left(durations[sponsor_class], value) + 1
            max_rank = bisect_right(durations[sponsor_class], value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def count_collaborations(data: str) -> dict[str, dict[str, int]]:
    """Map each sponsor to its partners and the number of studies shared with each."""
    sponsor_rows = (
        connect(data)
        .sql("SELECT nct_id, sponsor_type, name FROM study_sponsors")
        .fetchall()
    )
    shared_studies = {name: defaultdict(set) for _, _, name in sponsor_rows}
    for nct_id, lead in (
        (study_id, name) for study_id, role, name in sponsor_rows if role == "lead"
    ):
        for other_id, role, name in sponsor_rows:
            if other_id == nct_id and role == "collaborator" and name != lead:
                shared_studies[lead][name].add(nct_id)
                shared_studies[name][lead].add(nct_id)
    return {
        name: {partner: len(ids) for partner, ids in partners.items()}
        for name, partners in shared_studies.items()
    }


@pytest.fixture(params=["odd rows", "odd rows in huge teams", "dataset"])
def sponsor_data(request, spark, medium_data, tmp_path, monkeypatch) -> str:
    if request.param == "dataset":
        return medium_data
    if request.param == "odd rows in huge teams":
        monkeypatch.setattr(sponsors, "MAX_PAIRED_SIDE", 1)
        monkeypatch.setattr(overlap, "PAIRS_PER_ROW", 0.9)
    # One (leads, collaborators) tuple per study; each letter is a sponsor.
    teams = [("A", "ABC"), ("AB", "AB"), ("", "DE"), ("F", "F"), ("G", "H"), ("C", "I")]
    teams += [("GKLMN", "MNOPH"), ("KQ", "OR")]
    sponsor_rows = [
        (str(study_index), role, name, None)
        for study_index, team in enumerate(teams)
        for role, names in zip(("lead", "collaborator"), team, strict=True)
        for name in names
    ]
    return write_dataset(
        tmp_path, study_sponsors=[*sponsor_rows * 2, ("0", "funder", "J", None)]
    )


def test_connected_components_match_breadth_first_search(spark, sponsor_data):
    adjacency = count_collaborations(sponsor_data)
    expected = []
    for name in adjacency:
        component, frontier = set(), {name}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - component
        expected.append((name, min(component), len(component), len(adjacency[name])))
    assert rows(jobs.sponsor_network_components(spark, sponsor_data)) == multiset(
        *expected
    )


def test_network_ranks_satisfy_pagerank_equation(spark, sponsor_data):
    adjacency = count_collaborations(sponsor_data)
    weighted_degrees = {
        name: sum(edges.values()) for name, edges in adjacency.items() if edges
    }
    ranks = rows(jobs.sponsor_network_rank(spark, sponsor_data))
    assert {name: weight for name, weight, _ in ranks} == weighted_degrees
    scores = {name: score for name, _, score in ranks}
    for name, score in scores.items():
        inflow = sum(
            scores[node] * weight / weighted_degrees[node]
            for node, weight in adjacency[name].items()
        )
        assert score == pytest.approx(0.15 + 0.85 * inflow, rel=1e-9)


@pytest.fixture(scope="module")
def few_studies(spark, tmp_path_factory) -> str:
    sites = {"a": "XYY", "b": "XYZ", "c": "X", "orphan": "YZ"}
    return write_dataset(
        tmp_path_factory.mktemp("few"),
        studies=[
            study(
                "a", 10, lead_sponsor_name="Big", has_results=True, enrollment_count=5
            ),
            study("b", 41, lead_sponsor_name="Big", enrollment_count=7),
            study("c", 20, "TERMINATED", lead_sponsor_name="One"),
            study("d", 90, "WITHDRAWN", lead_sponsor_name="Two"),
        ],
        study_locations=[
            {"nct_id": nct_id, "country": country}
            for nct_id in sites
            for country in sites[nct_id]
        ],
        study_phases=[("a", "PHASE2"), ("a", "PHASE1")],
        study_sponsors=[("a", "lead", "Big", None), ("a", "collaborator", "Two", None)],
        study_outcomes=[
            {"nct_id": "a", "outcome_type": outcome_type}
            for outcome_type in ("primary", "primary", "other")
        ],
        mesh_terms=[
            ("a", "M1", "Later name", False, "condition"),
            ("a", "M1", "Earlier name", True, "condition"),
            ("b", "M1", None, True, "condition"),
            ("c", "M1", None, None, "condition"),
            ("c", "M1", "Other branch", True, "intervention"),
        ],
    )


def test_sponsor_scorecard_matches_known_values(spark, few_studies):
    assert rows(jobs.sponsor_scorecard(spark, few_studies)) == multiset(
        ("Big", 1, 2, 2, 0, 1, 25.5, 3),
        ("One", 2, 1, 0, 1, 0, None, 1),
        ("Two", 2, 1, 0, 0, 0, None, 0),
    )


def test_mesh_category_rollup_matches_known_values(spark, few_studies):
    assert rows(jobs.mesh_category_rollup(spark, few_studies)) == multiset(
        ("condition", "M1", "Earlier name", 3, 2, 2, 26),
        ("intervention", "M1", "Other branch", 1, 0, 0, None),
    )


def test_study_profiles_match_known_values(spark, few_studies):
    assert rows(
        jobs.study_profiles(spark, few_studies).filter("nct_id IN ('a', 'd')")
    ) == multiset(
        (
            "a",
            None,
            "COMPLETED",
            ("PHASE1", "PHASE2"),
            (),
            (),
            ("Two",),
            ("X", "Y"),
            3,
            2,
        ),
        ("d", None, "WITHDRAWN", (), (), (), (), (), 0, 0),
    )


def test_country_pairs_match_known_values(spark, few_studies):
    assert rows(jobs.country_pairs(spark, few_studies)) == multiset(
        ("X", "Y", 2, 2 / 4), ("X", "Z", 1, 1 / 4), ("Y", "Z", 2, 2 / 3)
    )


def test_active_studies_by_month_match_known_values(spark, few_studies):
    monthly_df = jobs.active_studies_by_month(spark, few_studies)
    assert monthly_df.count() == 492
    assert rows(monthly_df.filter("running > 0")) == multiset(
        (date(2020, 1, 1), 3, 2, 3, 12), (date(2020, 2, 1), 0, 1, 1, 7)
    )


def test_survival_curve_matches_known_values(spark, few_studies):
    assert sorted(rows(jobs.duration_survival_curve(spark, few_studies))) == [
        ("UNKNOWN", 10, 3, 1, pytest.approx(2 / 3)),
        ("UNKNOWN", 41, 1, 1, 0),
    ]


def test_split_eligibility_criteria_matches_known_values(spark, tmp_path):
    text = "Adults\r\n\n INCLUSION Criteria: \n* * a\n1.5 mg\nExclusion criteria\n12)\u00a0b\n-\n-"
    data = write_dataset(
        tmp_path, studies=[study("a", eligibility_criteria=text), study("b")]
    )
    assert rows(
        jobs.split_eligibility_criteria(spark, data).drop("nct_id")
    ) == multiset(
        (1, "unspecified", "Adults"),
        (2, "inclusion", "* a"),
        (3, "inclusion", "1.5 mg"),
        (4, "exclusion", "b"),
        (5, "exclusion", "-"),
        (6, "exclusion", "-"),
    )
