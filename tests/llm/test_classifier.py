import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studydock.llm import classifier, jobs
from studydock.llm.classifier import train_quality_model
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_text_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def make_junk_text(text: str) -> str:
    """Return a synthetic low-quality version of the text."""
    return text.upper().replace(" ", "!! ")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        generate_text(i, 150) if i % 4 else make_junk_text(generate_text(i, 150))
        for i in range(200)
    ]
    label_rows = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (999, 0),
    ]
    return with_clashing_columns(make_text_df(spark, enumerate(texts))), labels(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples)


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_id(
        jobs.quality_scores(spark, data_dir), "held_out", "score", "predicted"
    )
    label_rows = read_table_rows(data_dir, "labels", "doc_id", "quality")
    held_out = [
        (*scores[doc_id][1:], quality)
        for doc_id, quality in label_rows
        if scores[doc_id][0]
    ]
    assert len(held_out) > 500
    assert sum(predicted == quality for _, predicted, quality in held_out) > 0.97 * len(
        held_out
    )
    assert sum((score - quality) ** 2 for score, _, quality in held_out) < 0.025 * len(
        held_out
    )


def test_held_out_labels_do_not_affect_scores(spark, medium_data, tmp_path):
    shutil.copy(f"{medium_data}/documents.parquet", tmp_path)
    flipped_labels = [
        {"doc_id": doc_id, "quality": quality ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0)}
        for doc_id, quality in read_table_rows(
            medium_data, "labels", "doc_id", "quality"
        )
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    scores = [
        collect_by_id(jobs.quality_scores(spark, str(path)))
        for path in (medium_data, tmp_path)
    ]
    assert scores[0] == scores[1]


def test_score_uses_full_text(spark, model):
    good = generate_text(1000, 50_000)
    bad = make_junk_text(generate_text(1001, 50_000))
    scores = collect_by_id(
        model.score(
            make_text_df(spark, enumerate([bad[:3000] + good, good[:3000] + bad]))
        ),
        "score",
    )
    assert scores[0][0] > 0.9
    assert scores[1][0] < 0.1


def test_scores_edge_case_rows(spark, model):
    documents = with_clashing_columns(
        make_text_df(spark, [(None, text) for text in 2 * EDGE_CASE_TEXTS])
    )
    scored = model.score(documents).select("text", "margin", "score").collect()
    assert len(scored) == 2 * len(set(scored)) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 < score < 1 for *_, score in scored)
    assert {margin for text, margin, _ in scored if not text} == {0}
    assert model.score(documents.limit(0)).collect() == []


def test_training_sample_respects_row_and_byte_limits(examples, monkeypatch):
    monkeypatch.setattr(classifier, "_fit", lambda *args: args)
    samples, counts = train_quality_model(*examples, sample_rows=20)
    assert (list(map(len, samples)), counts) == ([20, 20], [50, 150])
    samples, _ = train_quality_model(*examples, sample_bytes=9000)
    assert all(7000 < sum(map(len, texts)) <= 9000 for texts in samples)


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, 1)], 0.5)]
)
def test_insufficient_training_data_falls_back_to_prior(spark, rows, score):
    documents = make_text_df(spark, [(0, None), (1, "word")])
    scored = train_quality_model(documents, labels(spark, rows)).score(documents)
    assert collect_by_id(scored, "score") == {0: (score,), 1: (score,)}
