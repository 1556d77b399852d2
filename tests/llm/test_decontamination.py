import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studydock.llm import decontamination, jobs
from studydock.llm.decontamination import drop_contaminated, find_contamination
from studydock.llm.fm_index import FMIndex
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


def benchmark(spark, items):
    return make_text_df(spark, items, ("item_id", "text"))


def test_job_matches_brute_force_without_shuffle(spark, medium_data, corpus):
    items = read_table_rows(medium_data, "benchmark", "item_id", "text")
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in plain.compute_contamination(
            corpus, items, 10
        ).items()
    }
    result_df = jobs.benchmark_overlap(spark, medium_data)
    assert collect_by_id(result_df) == expected
    assert "Exchange" not in get_query_plan(result_df)


def test_contaminated_spans_are_merged_and_removed(spark):
    items = [
        (10, "One two three four"),
        (9, "TWO three four five"),
        (2, "é!"),
        (None, "nameless"),
    ]
    text = "\U0001f600 one, two-three FOUR five; É é. nameless two three"
    documents_df = with_clashing_columns(
        make_text_df(spark, [(1, text), (2, "four one two")])
    )
    result_df = find_contamination(documents_df, benchmark(spark, items), window=3)
    expected_spans = [(2, 26, 1, 6), (30, 31, 7, 8), (33, 41, 8, 9)]
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids", "spans", "clean_text"
    ) == {
        1: (11, 7, ["10", "2", "9"], expected_spans, "\U0001f600 ; É .  two three"),
        2: (3, 0, [], [], "four one two"),
    }


@pytest.mark.parametrize(
    ("block_bytes", "shard_bytes"), [(1 << 20, 1 << 20), (500, 300)]
)
def test_edge_cases_across_block_and_shard_sizes(
    spark, monkeypatch, block_bytes, shard_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(1)
    long_text = generate_text(1, 100_000)

    def make_random_text(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices("abc", k=rng.randint(min_words, max_words)))

    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                *(make_random_text(0, 80) for _ in range(100)),
            ]
        )
    )
    items = [
        *enumerate(
            [
                None,
                "",
                "...",
                "la la",
                long_text[-150:],
                *(make_random_text(5, 25) for _ in range(30)),
            ]
        )
    ]
    items += [items[-1], (3, "tock tick")]
    result_df = find_contamination(
        make_text_df(spark, texts.items()), benchmark(spark, items), window=7
    )
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == plain.compute_contamination(texts, items, 7)


def test_drops_only_contaminated_rows_in_single_udf_pass(spark):
    rows = [(1, "clean"), (1, "clean"), (1, "a leak"), (None, None)]
    documents_df = with_clashing_columns(make_text_df(spark, rows))
    clean_df = drop_contaminated(documents_df, benchmark(spark, [(1, "leak")]))
    assert clean_df.columns == documents_df.columns
    assert get_query_plan(clean_df).count(") ArrowEvalPython") == 1
    assert sorted(row.text or "" for row in clean_df.collect()) == [
        "",
        "clean",
        "clean",
    ]
    assert drop_contaminated(documents_df, benchmark(spark, [])).count() == 4
    assert (
        drop_contaminated(
            documents_df.limit(0), benchmark(spark, [(1, "leak")])
        ).collect()
        == []
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(text, pattern):
    text = [*text, 3]
    index = FMIndex(np.array(text), sample_step=5)
    (first_row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected
