"""Tests for entity resolution on synthetic sponsors and sites with known ground truth."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from math import comb

import pytest

from studydock.resolve import jobs
from tests.build import multiset, rows, study, write_dataset
from tests.compare import connect


@pytest.mark.parametrize("scale", [1, 100])
def test_merges_spelling_variants_and_typos_but_not_distinct_sponsors(
    spark, tmp_path, scale
):
    # (name, study count, sponsor class, expected canonical name, expected match type)
    cases = [
        ("Varelo Médica S.A.", 60, "INDUSTRY", "Varelo Médica S.A.", "canonical"),
        ("VARELO MEDICA", 2, None, "Varelo Médica S.A.", "spelling"),
        (
            "The Varelo-Médica Co., Ltd. ",
            1,
            "INDUSTRY",
            "Varelo Médica S.A.",
            "spelling",
        ),
        ("Varelo Medcia", 1, "INDUSTRY", "Varelo Médica S.A.", "slip"),
        ("Varello Medica", 2, "INDUSTRY", "Varelo Médica S.A.", "slip"),
        ("Varela Medica", 9, "INDUSTRY", "Varela Medica", "canonical"),
        ("Barelo Medica", 1, "OTHER", "Barelo Medica", "canonical"),
        ("Varelo University", 1, "INDUSTRY", "Varelo University", "canonical"),
        ("Field Group 12", 40, "OTHER", "Field Group 12", "canonical"),
        ("Field Group 13", 1, "OTHER", "Field Group 13", "canonical"),
        ("Oro & Pell", 1, "OTHER", "Oro & Pell", "canonical"),
        ("ORO AND PELL", 1, "OTHER", "Oro & Pell", "spelling"),
        ("???", 1, None, "???", "canonical"),
        ("---", 1, None, "---", "canonical"),
    ]
    mentions = [
        (str(i), "collaborator", name, sponsor_class)
        for name, study_count, sponsor_class, *_ in cases
        for i in range(study_count * scale)
    ]
    lead_studies = [
        study("0", lead_sponsor_name="VARELO MEDICA"),
        study("1", lead_sponsor_name=cases[0][0]),
    ]
    data = write_dataset(
        tmp_path, study_sponsors=mentions * 2, studies=[*lead_studies, study("2")]
    )
    assert rows(jobs.resolve_sponsor_names(spark, data)) == multiset(
        *(
            (name, canonical, match, count * scale)
            for name, count, _, canonical, match in cases
        )
    )
    scorecard_df = jobs.resolved_sponsor_scorecard(spark, data)
    assert rows(scorecard_df, "lead_sponsor_name", "studies") == multiset(
        ("Varelo Médica S.A.", 2)
    )


def test_typo_corrections_are_not_transitive(spark, tmp_path):
    counts = {"Varelo Medica": 400, "Varelo Medika": 20, "Varela Medika": 1}
    mentions = [
        (str(n), "lead", name, None) for name in counts for n in range(counts[name])
    ]
    resolved_df = jobs.resolve_sponsor_names(
        spark, write_dataset(tmp_path, study_sponsors=mentions)
    )
    assert rows(resolved_df, "canonical_name") == multiset(
        *[("Varelo Medica",)] * 2, ("Varela Medika",)
    )


def site(
    label: str, facility, city="Lanu", country="Orvenia", code=None, point=(None, None)
):
    """Build a site row that uses its ground-truth facility label as the study ID."""
    return (label, facility, None, city, None, country, code, *point)


SITES = [
    *[site("north", "Sankt Öra Clinic", code="100", point=(10, 20))] * 3,
    site("north", "SANKT ORA CLINIC ", country="orvenia "),
    site("north", "Sankt Öra Clinic", code="100", point=(20, 10)),
    site("north", "Sankt Öra Clinic", city=None, country="", point=(10, 20)),
    site("north", "Sankt Öra Clinic", country=None, code="100", point=(0, 0)),
    site("north", "Sankt Öra Clinic", city=None, code="1 00"),
    site("north", "Study Site 12", point=(10, 20)),
    site("north", None, code="100"),
    site("namesake", "Sankt Öra Clinic", city="Tobra", point=(30, 40)),
    site("north", "Sankt Ora Clniic", code="100", point=(10, 20)),
    site("north", "Sankt Öraa Clinic", country=None),
    *(
        site("medical", f"Sankt Ora {suffix}", code="7", point=(5, 6))
        for suffix in ("Medical Center", "Medical Centre", "Medcial Center")
    ),
    site("near namesake", "Sankt Ira Medical Center", code="7", point=(5, 7)),
    site("general here", "General Hospital", code="1000", point=(1, 2)),
    site(
        "general abroad",
        "General Hospital",
        country="Tavia",
        code="1000",
        point=(50, 90),
    ),
    site("general abroad", "General Hospital", city=None, country="Tavia", code="1000"),
    site("general unplaced", "General Hospital", country="Brune", code="1000"),
    site("tenant one", "Pell Unit", code="200", point=(11, 21)),
    site("tenant two", "Oro Unit", code="200", point=(11, 21)),
    site("either tenant", "Study Site", code="200", point=(11, 21)),
    site("either tenant", None, point=(11, 21)),
    site("only a town", "Study Site", city="Fatu"),
    site("nowhere", "Study Site", city=None),
    site("nowhere", None, city="", point=(0, 0)),
]


def test_facility_assignments_match_ground_truth(spark, tmp_path):
    data = write_dataset(tmp_path, study_locations=SITES)
    assigned_df = jobs.assign_site_facilities(spark, data)
    assert rows(assigned_df.drop("facility_id", "matched_by")) == multiset(*SITES)
    labels_by_facility = defaultdict(set)
    for label, facility_id in rows(assigned_df, "nct_id", "facility_id"):
        labels_by_facility[facility_id].add(label)
    assert sorted(map(sorted, labels_by_facility.values())) == [
        [expected_label] for expected_label in sorted({row[0] for row in SITES})
    ]
    assert labels_by_facility[None] == {"nowhere"}

    facilities = rows(jobs.resolve_facilities(spark, data).drop("facility_id"))
    expected = (
        "Sankt Öra Clinic",
        "Lanu",
        None,
        "Orvenia",
        "100",
        Decimal(10),
        Decimal(20),
        12,
        1,
    )
    assert expected in facilities
    assert sum(row[-2] for row in facilities.elements()) == len(SITES)


def test_resolution_preserves_site_count_and_rarely_splits_facilities(
    spark, medium_data
):
    facilities_pdf = jobs.resolve_facilities(spark, medium_data).toPandas()
    [(site_count,)] = (
        connect(medium_data).sql("SELECT count(*) FROM study_locations").fetchall()
    )
    assert facilities_pdf.sites.sum() == site_count
    assert facilities_pdf.facility_id.is_unique
    # In this dataset, no two facilities share a non-generic name.
    assert facilities_pdf.name.count() <= 1.01 * facilities_pdf.name.nunique()


def make_noisy_site(location: dict, rng: random.Random) -> dict:
    """Return the site with up to three random corruptions, such as typos or missing values."""
    name = location["facility"]
    i = rng.randrange(len(location["facility"]) - 1)
    typos = (
        name[i + 1] + name[i],
        name[i],
        name[i] + name[i : i + 2],
        "x" + name[i + 1],
    )
    latitude = location["latitude"]
    longitude = location["longitude"]
    corruptions = [
        {"facility": name[:i] + rng.choice(typos) + name[i + 2 :]},
        {"facility": f" {name.upper()}."},
        *(
            {field: rng.choice([None, ""])}
            for field in ("city", "state", "country", "zip")
        ),
        {"latitude": None},
        {"latitude": longitude, "longitude": latitude},
        {"latitude": round(latitude, 3), "longitude": round(longitude, 3)},
    ]
    for corruption in rng.sample(corruptions, rng.randrange(4)):
        location = location | corruption
    return location


def test_pairwise_precision_and_recall_on_corrupted_sites(spark, medium_data, tmp_path):
    """Check match quality on six noisy submissions per facility.

    Each facility has a hard negative in another country with the same name and postal code or city.
    """
    baseline = connect(medium_data).sql(
        """SELECT facility AS nct_id, facility, city, state, country, zip, latitude, longitude
        FROM study_locations WHERE facility NOT IN ('Study Site', '') AND COLUMNS(*) IS NOT NULL
            AND abs(latitude) BETWEEN 0.1 AND 89
        GROUP BY facility, city, state, country, zip, latitude, longitude HAVING count(*) > 2
        QUALIFY row_number() OVER (PARTITION BY facility
            ORDER BY count(*) DESC, latitude, country) = 1
        ORDER BY facility"""
    )
    locations = [
        dict(zip(baseline.columns, row, strict=True)) for row in baseline.fetchall()
    ]
    for i, location in enumerate(locations.copy()):
        overrides = {
            "nct_id": str(i),
            "country": "Tavia",
            "latitude": -location["latitude"],
        }
        locations.append(
            location | overrides | {"city" if i % 2 else "zip": f"Other {i}"}
        )
    rng = random.Random(7)
    submissions = [
        make_noisy_site(location, rng) for location in locations for _ in range(6)
    ]
    data = write_dataset(
        tmp_path, study_locations=locations[:100], site_submissions=submissions
    )
    matched = rows(
        jobs.match_submitted_sites(spark, data), "nct_id", "facility_id", "in_store"
    )

    def count_pairs(*key_indices: int) -> int:
        group_sizes = Counter(
            tuple(row[idx] for idx in key_indices) for row in matched.elements()
        )
        return sum(
            comb(size, 2) for key, size in group_sizes.items() if None not in key
        )

    assert len(locations) > 300
    assert count_pairs(0, 1) / count_pairs(1) > 0.98
    assert count_pairs(0, 1) / count_pairs(0) > 0.97
    assert sum(in_store for *_, in_store in matched.elements()) == pytest.approx(
        600, abs=20
    )


def test_submitted_sponsors_resolve_to_stored_names(spark, tmp_path):
    stored = [(str(i), "lead", "Varelo Medica", "INDUSTRY") for i in range(9)]
    submissions = [("a", "Varelo Medcia Ltd"), ("b", "Unheard Of"), ("c", None)]
    data = write_dataset(
        tmp_path, study_sponsors=stored, sponsor_submissions=submissions
    )
    assert rows(
        jobs.match_submitted_sponsors(spark, data), "canonical_name", "match"
    ) == multiset(("Varelo Medica", "slip"), ("Unheard Of", "canonical"))


def test_matching_in_dense_city_does_not_materialize_exploded_rows(
    spark, tmp_path, scratch_rows
):
    stored = [
        site(str(n), f"Sankt Ora Infirmary {n}", point=(1, 1 + n)) for n in range(100)
    ]
    # Synthetic submissions without coordinates: an exact match, a typo and an unknown facility.
    names = ("Sankt Ora Infirmary 7", "Sankt Ora Infrimary 8", "Pell Infirmary")
    submissions = [
        {"nct_id": "a", "facility": name, "city": "Lanu", "country": "Orvenia"}
        for name in names
    ]
    data = write_dataset(tmp_path, study_locations=stored, site_submissions=submissions)
    assert rows(
        jobs.match_submitted_sites(spark, data), "facility", "in_store"
    ) == multiset(*zip(names, (True, True, False), strict=True))
    assert max(scratch_rows) <= len(stored) + len(submissions)
