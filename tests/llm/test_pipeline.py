import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from studydock.llm import frames
from studydock.llm.jobs import load_word_encoder
from studydock.llm.tokens import TOKEN_DTYPE
from studydock.sources.scratch import materialize
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_text_df,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 300) for doc_id in range(150)} | {
    150: generate_text(150, 60_000)
}
# Synthetic cases: low-quality text, exact and near duplicates, benchmark contamination and a credential.
DIRTY_DOCS = {
    201: generate_text(201, 300).replace(" ", "### "),
    202: CLEAN_DOCS[1],
    203: replace_random_words(CLEAN_DOCS[2], 2, seed=1),
    204: f"{generate_text(204, 300)}\n{BENCHMARK_ITEM}",
    205: f"{generate_text(205, 300)} password=madeup",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_DOCS.items(),
        *DIRTY_DOCS.items(),
        *enumerate(EDGE_CASE_TEXTS, 300),
        (3, CLEAN_DOCS[3]),
        (None, CLEAN_DOCS[4]),
    ]
    metadata_columns = {
        "lang": F.lit("en"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text"),
    }
    documents_df = with_clashing_columns(
        make_text_df(spark, rows).withColumns(metadata_columns)
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    make_text_df(spark, [(1, BENCHMARK_ITEM)], ("item_id", "text")).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_affects_only_expected_rows_without_broadcast_joins(
    spark, folder, monkeypatch, setting
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    affected_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, documents_df, folder))
        assert result_df.dtypes == documents_df.dtypes
        affected_df = documents_df.select("doc_id", "text").exceptAll(
            result_df.select("doc_id", "text")
        )
        documents_df, affected_ids[name] = result_df, {
            row.doc_id for row in affected_df.collect()
        }
    assert affected_ids == {
        "quality_rules": {201, *range(300, 300 + len(EDGE_CASE_TEXTS))},
        "near_duplicates": {202, 203, 3, None},
        "decontamination": {204},
        "secrets": {205},
    }


def test_sequences_contain_exactly_the_clean_and_redacted_texts(spark, folder):
    texts = CLEAN_DOCS | {205: DIRTY_DOCS[205].replace("madeup", "[REDACTED]")}
    encoded_texts = load_word_encoder().encode(
        [text.encode() for text in texts.values()]
    )
    actual = dict.fromkeys(texts, b"")
    for chunk in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        actual[chunk.doc_id] += chunk.ids
    assert list(actual.values()) == [
        encoded + np.array(1, TOKEN_DTYPE).tobytes() for encoded in encoded_texts
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, stage):
    empty_df = materialize(spark.read.parquet(f"{folder}/documents.parquet").limit(0))
    assert stage(spark, empty_df, folder).collect() == []
