import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studydock.llm import jobs
from studydock.llm.packing import (
    assemble_sequences,
    first_fit,
    pack_documents,
    pack_chunks,
)
from studydock.llm.tokens import TOKEN_DTYPE, Encoder
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    make_text_df,
    generate_text,
    with_clashing_columns,
)


def tokenizer_path(name: str = jobs.TOKENIZER_FILE) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return jobs.load_word_encoder()


def check_contiguous_and_count_tokens(chunks, key_col: str, offset_col: str) -> dict:
    """Return token counts per document or sequence, asserting its chunks are contiguous from 0."""
    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda row: row[offset_col]):
        assert chunk[offset_col] == token_counts[chunk[key_col]]
        token_counts[chunk[key_col]] += chunk.length
    return token_counts


def test_job_packs_every_token_once_with_little_padding(
    spark, medium_data, corpus, ids_of
):
    chunks = jobs.packed_pieces(spark, medium_data).collect()
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 1], TOKEN_DTYPE)
        for doc_id, text in corpus.items()
    }
    assert check_contiguous_and_count_tokens(chunks, "doc_id", "start") == {
        doc_id: len(tokens_by_doc[doc_id]) for doc_id in tokens_by_doc
    }
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
    sequence_lengths = check_contiguous_and_count_tokens(
        chunks, "sequence_id", "offset"
    ).values()
    assert max(sequence_lengths) <= 2048
    assert sum(sequence_lengths) > 0.99 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, encoder, ids_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    packed_df = pack_documents(
        with_clashing_columns(make_text_df(spark, rows)), encoder, 100, end_id=1
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 100, pad_id=7).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, TOKEN_DTYPE)
        actual[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*ids_of(text), 1]
    assert actual == expected
    for _, n_tokens, _, token_ids in sequences.values():
        padding = 0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        assert (
            np.frombuffer(token_ids, TOKEN_DTYPE)[n_tokens:].tolist() == [7] * padding
        )
    assert (
        pack_documents(make_text_df(spark, []), encoder, 100, end_id=1).collect() == []
    )


def test_groups_are_balanced_and_independent_of_partitioning(spark):
    chunks_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id) doc_id", "id start", "1 + id % 50 length"
    )
    first, second = (
        sorted(pack_chunks(chunks_df.repartition(n), 64, 6).collect()) for n in (2, 5)
    )
    assert first == second
    assert all(
        850 < size < 1150
        for size in np.bincount([row.sequence_id >> 32 for row in first])
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.sampled_from([*" \n\t'sΣİ\u0301\u00a0\x1c.", "<|endoftext|>"])
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, fragments):
    text = "".join(fragments)
    assert np.frombuffer(
        encoder.encode([text.encode()])[0], TOKEN_DTYPE
    ).tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\nand a line. "
    token_ids = np.frombuffer(
        Encoder(path).encode([text.encode()])[0], TOKEN_DTYPE
    ).tolist()
    assert Tokenizer.from_file(path).decode(token_ids) == text


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_tournament_tree_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), ([], [])
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected[0].append(bin_index)
        expected[1].append(bin_loads[bin_index])
        bin_loads[bin_index] += length
    assert first_fit(lengths, 20) == expected
