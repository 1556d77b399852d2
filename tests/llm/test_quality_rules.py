import random

import numpy as np
import pytest

from studydock import sqltext
from studydock.llm import jobs, mcd
from studydock.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from studydock.sources.scratch import Scratch
from tests.compare import assert_matches_sql
from tests.llm import plain
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_text_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.test_plans import get_query_plan

BASE_QUALITY_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
COLUMNS = ("doc_id", "text", "lang", "source")


def test_job_matches_reference_sql_and_agrees_with_labels(
    spark, medium_data, monkeypatch
):
    plans = []
    original_materialize = Scratch.materialize
    monkeypatch.setattr(
        Scratch,
        "materialize",
        lambda *args: plans.append(get_query_plan(args[1]))
        or original_materialize(*args),
    )
    result_df = jobs.quality_verdicts(spark, medium_data)
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Arrow", "RDD", "Cartesian")
    )
    assert_matches_sql(
        result_df.select("doc_id", *BASE_QUALITY_COLUMNS),
        medium_data,
        sqltext.build_statement("text_statistics"),
    )

    kept_by_id = collect_by_id(result_df.filter("NOT base_failed"), "kept")
    labels = read_table_rows(medium_data, "labels", "doc_id", "quality")
    for label, expected in ((0, False), (1, True)):
        predictions = [
            kept_by_id[doc_id][0]
            for doc_id, quality in labels
            if quality == label and doc_id in kept_by_id
        ]
        assert predictions.count(expected) >= 0.97 * len(predictions) > 0


def test_statistics_for_edge_case_texts(spark):
    rng = random.Random(1)
    random_texts = (
        "".join(rng.choices("ab#|É \n\r", k=rng.randint(0, 400))) for _ in range(100)
    )
    texts = [
        "a b c x a b c\n\n \n \n<é>\n<é>\n<é> ",
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *random_texts,
    ]
    result_df = evaluate_quality(
        with_clashing_columns(make_text_df(spark, enumerate(texts)))
    )
    actual = collect_by_id(result_df, *BASE_QUALITY_COLUMNS)
    assert actual[0] == (10, 16, 6, 1, 6, True)
    assert actual == {
        doc_id: plain.compute_quality_stats(text) for doc_id, text in enumerate(texts)
    }
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_outliers_are_detected_per_language_and_source(spark):
    def make_normal_text(seed: int) -> str:
        return generate_text(seed, 150)

    def make_uppercase_text(seed: int) -> str:
        return make_normal_text(seed).upper()

    case_specs = [
        (120, make_normal_text, "en", "news", True),
        (30, make_uppercase_text, "en", "news", False),
        (45, make_uppercase_text, "en", "telegrams", True),
        (2, make_normal_text, "en", "telegrams", False),
        (60, make_normal_text, None, None, True),
        (3, make_normal_text, None, "rare", True),
        (3, make_uppercase_text, None, "rare", False),
        (1, make_normal_text, "xx", "rare", True),
    ]
    cases = [spec for count, *spec in case_specs for _ in range(count)]
    rows = [
        (doc_id, make_text(doc_id), lang, source)
        for doc_id, (make_text, lang, source, _) in enumerate(cases)
    ]
    actual = collect_by_id(
        evaluate_quality(
            make_text_df(spark, rows, COLUMNS), QualityRules(min_group=40)
        ),
        "kept",
    )
    assert [actual[doc_id][0] for doc_id in range(len(rows))] == [
        is_kept for *_, is_kept in cases
    ]


def test_filters_rows_individually_and_preserves_columns(spark):
    valid_text = generate_text(1, 80)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, "short"),
        (None, valid_text),
        (None, None),
        (2, ""),
    ]
    documents_df = with_clashing_columns(make_text_df(spark, rows))
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert sorted((row.doc_id or 0, row.text) for row in filtered_df.collect()) == [
        (0, valid_text),
        *rows[:2],
    ]
    assert drop_low_quality(documents_df.limit(0)).collect() == []


def test_mcd_estimate_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([5, -3, 0], covariance, 8000)
    # Multivariate outliers: each coordinate is plausible alone, but together they violate the correlation.
    outliers = rng.normal([7, -5, 0], 0.4, (1200, 3))
    rows = [
        ("all", *point)
        for point in (np.rint(np.vstack([inliers, outliers]) * 64) / 64).tolist()
    ]
    points_df = spark.createDataFrame(
        rows, "scope string, x0 double, x1 double, x2 double"
    )
    with Scratch(spark) as scratch:
        (model,) = mcd.fit(points_df, [0.01] * 3, 0.75, scratch).collect()
    precision = [
        [model[f"p{min(i, j)}_{max(i, j)}"] for j in range(3)] for i in range(3)
    ]
    estimate = np.linalg.inv(precision)
    assert [model.m0, model.m1, model.m2] == pytest.approx([5, -3, 0], abs=0.1)
    assert estimate / estimate[0, 0] == pytest.approx(covariance, abs=0.1, rel=0.1)
    assert model.log_det == pytest.approx(np.linalg.slogdet(estimate)[1])


def test_chi_square_quantiles_match_reference_values():
    assert mcd.chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=0.001)
    assert mcd.chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=0.001)
