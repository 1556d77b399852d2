from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studydock.llm import jobs
from studydock.llm.__main__ import main
from studydock.llm.alignment import align, longest_increasing_subsequence
from studydock.llm.license_templates import TEMPLATES, Template
from studydock.llm.licenses import scan_licenses
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_text_df,
    generate_text,
    with_clashing_columns,
)

LICENSE_BY_NOTICE = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}
MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def run_license_scan(spark, texts) -> list[list]:
    results = collect_by_id(
        scan_licenses(with_clashing_columns(make_text_df(spark, enumerate(texts)))),
        "licenses",
    )
    return [results[doc_id][0] for doc_id in range(len(texts))]


def test_job_detects_notices_without_false_positives(spark, medium_data, corpus):
    actual = collect_by_id(jobs.license_matches(spark, medium_data), "licenses")
    for doc_id, text in corpus.items():
        normalized_text = " ".join(text.split())
        full_matches = {
            match.license for match in actual[doc_id][0] if match.coverage == 1
        }
        assert full_matches == {
            name
            for notice, name in LICENSE_BY_NOTICE.items()
            if notice in normalized_text
        }
        assert "icense" in text or "reserved" in text or not actual[doc_id][0]


def test_each_template_matches_only_its_own_license(spark):
    prefix = generate_text(1, 300) + " the of to \U0001f600 "
    texts = [
        f"{prefix}{template.text.upper()} and the {generate_text(2, 300)}"
        for template in TEMPLATES
    ]
    for template, (match,) in zip(
        TEMPLATES, run_license_scan(spark, texts), strict=True
    ):
        assert match[:4] == (template.license, template.category, 1.0, len(prefix))
        assert match.end == len(prefix) + len(template.text.rstrip("."))


def test_modified_and_adjacent_notices(spark):
    # Synthetic variations of the license text.
    reworded = MIT.replace("Software", "Work", 3).replace(
        "any person", "any natural or legal person"
    )
    cases = {
        "\n".join(f" * {line}" for line in reworded.splitlines()): [("MIT", 0.97)],
        MIT[: len(MIT) // 2]: [],
        "Distributed under the terms of the MIT license": [("MIT", 0.8)],
        "Licensed under the Apache License, Version 1.1": [],
        "// SPDX-License-Identifier: GPL-2.0-only\nint x = 3;": [("GPL-2.0", 1)],
        "# SPDX-License-Identifier: CC-BY-NC-SA-2.5": [("CC-BY-NC-SA-2.5", 1)],
        "SPDX-License-Identifier: Unheard-Of-1.0": [],
        "Distributed under the Boost Software License, Version 1.0.": [
            ("BSL-1.0", 0.89)
        ],
        "Sie kam mit the license; all seats are reserved": [],
        "All rights reserved. All rights reserved.": [("All-Rights-Reserved", 1)] * 2,
        "All rights reserved. Released under the MIT License.": [
            ("MIT", 1),
            ("All-Rights-Reserved", 1),
        ],
        f"{generate_text(3, 200_000)} {MIT}": [("MIT", 1)],
    }
    actual = [
        [(m.license, round(m.coverage, 2)) for m in matches]
        for matches in run_license_scan(spark, cases)
    ]
    assert actual == list(cases.values())


def test_edge_case_rows_and_templates(spark):
    documents_df = make_text_df(spark, [(None, text) for text in 2 * EDGE_CASE_TEXTS])
    actual = (
        scan_licenses(documents_df)
        .select("license", "category", "coverage", "licenses")
        .collect()
    )
    assert list(map(tuple, actual)) == [(None, None, 0.0, [])] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert scan_licenses(documents_df.limit(0)).collect() == []
    assert scan_licenses(documents_df, templates=[]).filter("coverage > 0").isEmpty()
    with pytest.raises(ValueError, match="own words"):
        scan_licenses(
            documents_df, [Template("X", "restricted", "absent", "some wording")]
        )


def test_gaps_are_aligned_on_locally_unique_words():
    text = "the x one y the z two the".split()
    template = "one the two".split()
    assert align(text, template) == [(2, 0), (4, 1), (6, 2)]


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    expected_length = max(
        n
        for n in range(9)
        for seq in combinations(values, n)
        if list(seq) == sorted(seq)
    )
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert len(subsequence) == expected_length
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(subsequence))


@settings(deadline=None, database=None)
@given(st.text("abcde", max_size=30), st.text("abcde", max_size=30))
def test_alignment_is_strictly_increasing_and_pairs_equal_words(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_job_runs_from_cli(spark, small_data, tmp_path):
    main(["license_matches", small_data, str(tmp_path / "found")])
    assert (
        spark.read.parquet(str(tmp_path / "found")).filter("coverage = 1").count() > 0
    )
