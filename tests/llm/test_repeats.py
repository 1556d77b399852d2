import random
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studydock.llm import jobs, recompression, repeats
from studydock.llm.arrays import changes, mix64
from studydock.llm.repeats import remove_repeats
from tests.llm import plain
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_text_df,
    generate_text,
    with_clashing_columns,
    words,
)

SMALL_ALPHABET_SEQUENCES = st.lists(st.integers(1, 3), max_size=60)


def hash_symbols(symbols) -> np.ndarray:
    return mix64(np.array(symbols, np.uint64))


def test_job_matches_brute_force(spark, medium_data, corpus):
    expected = {
        doc_id: (n_words, n_removed, sha256(clean_text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, clean_text) in plain.remove_repeated_spans(
            corpus, 13
        ).items()
    }
    assert collect_by_id(jobs.repeated_passages(spark, medium_data)) == expected


def test_removes_repeats_only_from_later_documents(spark):
    rows = [
        (1, "a b c d a b c"),
        (2, "x a b\tc y b c d z a b c"),
        (3, "c y b A B C"),
        (3, "c y b A B C"),
        (4, None),
        (4, "d z a"),
        (None, "x a b"),
    ]
    assert collect_by_id(
        remove_repeats(with_clashing_columns(make_text_df(spark, rows)), window=3)
    ) == {
        1: (7, 0, "a b c d a b c"),
        2: (12, 9, "x y z"),
        3: (6, 3, "A B C"),
        4: (3, 3, ""),
    }


@pytest.mark.parametrize("window", [1, 13, 50])
def test_word_runs_periodic_texts_and_edge_cases(spark, many_partitions, window):
    rng = random.Random(window)
    long_text = generate_text(1, 100_000)
    passage = words(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{generate_text(3, 40)} {long_text[200_000:400_000]}",
        *(
            " ".join(rng.choices("ab", [5, 1], k=rng.randint(0, 90)))
            for _ in range(150)
        ),
        *(
            " ".join(words(10 + i, i % 9) + passage[: 10 + i % 50] * 2)
            for i in range(150)
        ),
    ]
    rng.shuffle(texts)
    texts = {(i - 100) * 2**40: text for i, text in enumerate(texts)}
    actual = collect_by_id(remove_repeats(make_text_df(spark, texts.items()), window))
    assert actual == plain.remove_repeated_spans(texts, window)


def test_empty_table_and_invalid_window(spark):
    assert remove_repeats(make_text_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="window"):
        remove_repeats(make_text_df(spark, []), window=0)


@settings(deadline=None, database=None, max_examples=300)
@given(
    SMALL_ALPHABET_SEQUENCES,
    SMALL_ALPHABET_SEQUENCES,
    SMALL_ALPHABET_SEQUENCES,
    st.integers(1, 30),
)
def test_anchors_are_independent_of_context(prefix, passage, suffix, window):
    standalone_anchors = recompression.window_anchors(hash_symbols(passage), window)
    embedded_anchors = recompression.window_anchors(
        hash_symbols(prefix + passage + suffix), window
    )
    assert standalone_anchors.all()
    assert (
        standalone_anchors.tolist()
        == embedded_anchors[len(prefix) :][: len(standalone_anchors)].tolist()
    )


def test_recompression_levels_shrink_and_anchors_are_sparse():
    symbols = hash_symbols(range(1, 20_001))
    level_sizes = [
        len(level.name) for level in islice(recompression.levels(symbols), 4)
    ]
    assert level_sizes == pytest.approx(
        [20_000 * 0.75**level for level in range(4)], rel=0.03
    )
    assert changes(recompression.window_anchors(symbols, 13)).mean() < 0.25
    assert (
        len(next(islice(recompression.levels(hash_symbols([7] * 99)), 1, 2)).name) == 1
    )


def test_passage_in_every_document_does_not_skew_buckets():
    batch = pa.record_batch(
        {"doc_id": range(4000), "text": [" ".join(words(1, 13))] * 4000}
    )
    (output_batch,) = repeats._emit_anchor_records(iter([batch]), window=13, buckets=20)
    bucket_sizes = [len(records) for records in output_batch["records"].to_pylist()]
    assert len(bucket_sizes) == 20
    assert max(bucket_sizes) < 1.5 * min(bucket_sizes)
