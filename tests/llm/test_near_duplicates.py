import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studydock.llm import jobs, minhash, near_duplicates
from studydock.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tests.llm import plain
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    make_text_df,
    generate_text,
    with_clashing_columns,
    words,
)


@pytest.fixture
def confirmed_pairs(monkeypatch) -> list[int]:
    """Record how many distinct candidate pairs each step verifies using their full shingle sets."""
    pair_counts = []
    original_confirm = near_duplicates._BucketMatcher._confirmed

    def count_and_confirm(matcher, edges):
        pair_counts.append(edges.select("a", "b").distinct().count())
        return original_confirm(matcher, edges)

    monkeypatch.setattr(near_duplicates._BucketMatcher, "_confirmed", count_and_confirm)
    return pair_counts


def test_job_matches_brute_force(spark, medium_data, corpus):
    assert collect_by_id(
        jobs.near_duplicates(spark, medium_data)
    ) == plain.duplicate_groups(corpus, 4)


def test_similarity_threshold_transitive_matches_and_edge_cases(spark):
    tokens = [f"w{i}" for i in range(400)]
    long_text = generate_text(1, 150_000)
    texts = {
        100: "a b c d e f g h i",
        101: "A B C D\tE\nF G H",  # Jaccard similarity 4/5 with document 100
        102: "a b c d e f g",  # Jaccard similarity 3/4 with document 101
        200: long_text,
        -200: replace_random_words(long_text, 500, 2),
        **{
            300 - step: " ".join(tokens[8 * step : 8 * step + 100])
            for step in range(30)
        },
        **dict(enumerate(2 * EDGE_CASE_TEXTS)),
    }
    actual = collect_by_id(
        find_duplicate_groups(with_clashing_columns(make_text_df(spark, texts.items())))
    )
    assert actual == plain.duplicate_groups(texts, 5)
    assert [actual[doc_id] for doc_id in (100, 101, 102)] == [
        (5, 100, True),
        (4, 100, False),
        (3, 102, True),
    ]
    assert (actual[200][1], actual[300][1], actual[len(EDGE_CASE_TEXTS)]) == (
        -200,
        271,
        (0, 10, True),
    )


def test_finds_edges_not_incident_to_a_star_centre(spark, monkeypatch):
    """Results stay exact with a single LSH bucket, small tiles and FIRST_RAYS set to 1."""

    def assign_single_bucket(shingle_sets, bands, _):
        return np.zeros((len(shingle_sets.sizes()), bands), np.uint64)

    monkeypatch.setattr(near_duplicates, "band_buckets", assign_single_bucket)
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 16)
    monkeypatch.setattr(near_duplicates, "FIRST_RAYS", 1)
    texts = {
        i: replace_random_words(generate_text(i % 6, 90 + 20 * (i % 6)), i % 5, i)
        for i in range(1, 90)
    }
    texts[0] = "the first document is like no other"
    actual = collect_by_id(
        find_duplicate_groups(
            make_text_df(spark, texts.items()), SimilarityConfig(bands=1)
        )
    )
    assert actual == plain.duplicate_groups(texts, 5)
    assert 6 < sum(is_kept for *_, is_kept in actual.values()) < 60


def test_pruning_large_buckets_preserves_matches_from_shared_edits(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 12)
    variants = [
        replace_random_words(generate_text(1, 200), seed % 9, seed)
        for seed in range(300)
    ]
    texts = dict(
        enumerate(
            variants[::-1]
            + [replace_random_words(text, 4, 999) for text in variants[::3]]
        )
    )
    assert collect_by_id(
        find_duplicate_groups(make_text_df(spark, texts.items()))
    ) == plain.duplicate_groups(texts, 5)


def test_large_buckets_avoid_all_pairs_verification(spark, confirmed_pairs):
    original = generate_text(1, 300)
    template = generate_text(2, 170)
    texts = dict(
        enumerate(
            [
                *(replace_random_words(original, 1, seed) for seed in range(1500)),
                *(" ".join([template, *words(10 + seed, 30)]) for seed in range(1500)),
                *[generate_text(3, 100)] * 1500,
            ]
        )
    )
    actual = collect_by_id(
        find_duplicate_groups(make_text_df(spark, texts.items())), "component_id"
    )
    assert [component_id for (component_id,) in map(actual.get, texts)] == [
        *[0] * 1500,
        *range(1500, 3000),
        *[3000] * 1500,
    ]
    assert sum(confirmed_pairs) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (3, text_b),
        (3, None),
        (4, None),
        (None, text_b),
    ]
    documents_df = with_clashing_columns(make_text_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_by_id(deduplicated_df, "text", "kept") == {
        1: (text_a, "extra"),
        3: (text_b, "extra"),
        4: (None, "extra"),
    }


def test_empty_table(spark):
    assert find_duplicate_groups(make_text_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [8, 40, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    def make_text(pair_id: int, start: int) -> bytes:
        return " ".join(f"{pair_id}-{i}" for i in range(start, start + size)).encode()

    texts = [
        make_text(pair_id, start) for pair_id in range(60) for start in (0, size // 4)
    ]
    signatures = minhash.compute_signatures(minhash.build_shingle_sets(texts, 1), 240)
    assert signatures.all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.02)


@settings(deadline=None, database=None)
@given(*[st.sets(st.integers(0, 2**64 - 1), max_size=80)] * 3)
def test_parity_bitmaps_give_lower_bound_on_symmetric_difference(
    shared, left_extra, right_extra
):
    left = shared | left_extra
    right = shared | right_extra
    bitmaps = [
        minhash.build_parity_bitmap(np.array(list(hashes), np.uint64))
        for hashes in (left, right)
    ]
    folded = [minhash.fold_bitmap(bitmap, min(map(len, bitmaps))) for bitmap in bitmaps]
    assert np.bitwise_count(folded[0] ^ folded[1]).sum() <= len(left ^ right)
