"""Detect benchmark contamination in training documents.

Each task builds a word-level FM-index over a shard of documents and searches it for every benchmark
n-gram, so documents are never shuffled. The benchmark is broadcast in size-limited blocks, and each
block requires one pass over the documents.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from studydock.llm.arrays import merge_spans, offsets, expand_ranges, find_runs
from studydock.llm.batches import WorkerBroadcast, text_batches
from studydock.llm.fm_index import FMIndex
from studydock.llm.frames import temp_column_name
from studydock.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words, text_offsets
from studydock.sources.scratch import materialize

SHARD_BYTES = 2 << 20

# Target benchmark text size per broadcast block. A block can exceed it by at most one item.
BLOCK_BYTES = 16 << 20

_END_OF_DOCUMENT = 1
_FIRST_WORD_CODE = 2

_SPAN = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")]
)
_FINDINGS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN),
        "clean_text": pa.string(),
    }
)


class _Phrases(NamedTuple):
    """The n-grams of a block of benchmark items, stored as ranges of its word codes."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def find_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Each
    item is split into n-grams of `window` words, and a shorter item forms a single n-gram. A word
    is a hit if it falls within any n-gram match. The following columns are added or replaced:

    - n_words and n_hit: the total and matched word counts;
    - item_ids: the distinct IDs of items with a matching n-gram, as sorted strings;
    - spans: the merged matches, as code points [start, end) and words [first_word, end_word);
    - clean_text: the text with the spans removed.

    Rows are processed independently, so duplicates and null IDs need no special handling. Null
    text has no words. Items without words never match. Items with a null ID produce hits but are
    omitted from `item_ids`. An empty benchmark produces no hits.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    findings_col = temp_column_name()
    df = documents_df.withColumn(
        findings_col, F.lit(None).cast(from_arrow_schema(_FINDINGS_SCHEMA))
    )
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark_df)):
        phrases = WorkerBroadcast(
            documents_df.sparkSession, _build_phrases(items, window)
        )
        df = materialize(df) if block_idx else df
        df = df.withColumn(findings_col, _search_block(phrases, F.col(findings_col)))
    columns = {name: F.col(findings_col)[name] for name in _FINDINGS_SCHEMA.names}
    columns["clean_text"] = F.coalesce(columns["clean_text"], "text")
    return df.withColumns(columns).drop(findings_col)


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Return the original rows for which `find_contamination` reports no hits."""
    nested_df = documents_df.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(nested_df, benchmark_df, window)
        .where("n_hit = 0")
        .select("row.*")
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame,
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield at least one block of items, holding only one or two in driver memory at a time."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"),
        F.col("text").cast("string").cast("binary").alias("text"),
    ).where(F.length("text") > 0)
    total_bytes = items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    block, block_size = [], 0
    for item_id, text in items_df.repartition(
        1 + total_bytes // BLOCK_BYTES
    ).toLocalIterator():
        if block_size >= BLOCK_BYTES:
            yield block
            block, block_size = [], 0
        block.append((item_id, bytes(text)))
        block_size += len(text)
    yield block


def _build_phrases(items: list[tuple[str | None, bytes]], window: int) -> _Phrases:
    words = _split([text for _, text in items])
    lengths = np.minimum(words.counts(), window)
    ngram_counts = np.where(lengths > 0, words.counts() - lengths + 1, 0)
    item_indices = np.repeat(np.arange(len(items), dtype=np.int32), ngram_counts)
    starts = expand_ranges(words.bounds[:-1], ngram_counts).astype(np.int32)
    item_ids = [item_id for item_id, _ in items]
    lengths = lengths.astype(np.int32)[item_indices]
    return _Phrases(
        words.vocabulary, words.codes, starts, lengths, item_indices, item_ids
    )


def _split(texts: list[bytes]) -> Words:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _search_block(phrases: WorkerBroadcast, prev_findings: Column) -> Column:
    """Return the findings for one broadcast block, merged with those from previous blocks."""
    shard_bytes = SHARD_BYTES

    def search(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, spans, item_ids in batches:
            for row_slice, texts in text_batches(batch, shard_bytes):
                yield _search_shard(
                    texts, phrases.value, spans[row_slice], item_ids[row_slice]
                )

    # Marked nondeterministic only to stop Spark re-evaluating the UDF for a filter on its result.
    search_udf = F.arrow_udf(
        search, from_arrow_schema(_FINDINGS_SCHEMA)
    ).asNondeterministic()
    return search_udf(
        F.col("text").cast("string"), prev_findings["spans"], prev_findings["item_ids"]
    )


def _search_shard(
    texts: list[bytes],
    phrases: _Phrases,
    prev_spans: pa.ListArray,
    prev_item_ids: pa.ListArray,
) -> pa.StructArray:
    words = _split(texts)
    item_ids = [set(ids or ()) for ids in prev_item_ids.to_pylist()]
    starts, ends = _find_occurrences(words, phrases, item_ids)

    flat_spans = prev_spans.flatten()
    doc_offsets = words.bounds[pc.list_parent_indices(prev_spans).to_numpy()]
    starts, ends = merge_spans(
        np.concatenate(
            (starts, doc_offsets + flat_spans.field("first_word").to_numpy())
        ),
        np.concatenate((ends, doc_offsets + flat_spans.field("end_word").to_numpy())),
    )
    span_bounds = np.searchsorted(starts, words.bounds)
    text_starts = text_offsets(texts)
    spans = [[] for _ in texts]
    clean_texts = [None] * len(texts)
    for doc_idx in np.flatnonzero(np.diff(span_bounds)):
        span_slice = slice(span_bounds[doc_idx], span_bounds[doc_idx + 1])
        byte_offsets = np.column_stack(
            (words.edges[starts[span_slice], 0], words.edges[ends[span_slice] - 1, 1])
        )
        byte_offsets = [0, *(byte_offsets.ravel() - text_starts[doc_idx]), None]
        segments = [
            texts[doc_idx][start:end].decode(errors="replace")
            for start, end in pairwise(byte_offsets)
        ]
        char_spans = offsets([len(segment) for segment in segments])[1:-1].reshape(
            -1, 2
        )
        word_spans = (
            np.column_stack((starts[span_slice], ends[span_slice]))
            - words.bounds[doc_idx]
        )
        spans[doc_idx] = list(map(tuple, np.hstack((char_spans, word_spans)).tolist()))
        clean_texts[doc_idx] = "".join(segments[::2])

    n_hit = np.diff(offsets(ends - starts)[span_bounds])
    sorted_item_ids = [sorted(ids - {None}) for ids in item_ids]
    columns = [words.counts(), n_hit, sorted_item_ids, spans, clean_texts]
    return pa.record_batch(columns, schema=_FINDINGS_SCHEMA).to_struct_array()


def _find_occurrences(
    words: Words, phrases: _Phrases, item_ids: list[set]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word offsets of every match.

    Also updates `item_ids` in place with the IDs of the items that match each document.
    """
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD_CODE, words.bounds[1:], _END_OF_DOCUMENT)
    )
    code_map = (
        pc.index_in(phrases.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    codes = code_map[phrases.codes]
    unknown_cumsum = offsets(codes < 0)
    candidates = np.flatnonzero(
        unknown_cumsum[phrases.starts]
        == unknown_cumsum[phrases.starts + phrases.lengths]
    )
    rows, counts = index.search(
        codes + _FIRST_WORD_CODE,
        phrases.starts[candidates],
        phrases.lengths[candidates],
    )

    # Identical n-grams share the same suffix array rows, so deduplicate before locating them.
    hits = np.flatnonzero(counts)
    hits = hits[np.lexsort((phrases.lengths[candidates[hits]], rows[hits]))]
    rows = rows[hits]
    counts = counts[hits]
    lengths = phrases.lengths[candidates[hits]]
    run_starts, run_lengths = find_runs(rows, lengths)
    positions = index.locate(expand_ranges(rows[run_starts], counts[run_starts]))
    doc_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    run_indices = np.repeat(np.arange(len(run_starts)), counts[run_starts])

    hit_ids = [
        phrases.item_ids[item_idx] for item_idx in phrases.items[candidates[hits]]
    ]
    for doc_idx, run_idx in set(
        zip(doc_indices.tolist(), run_indices.tolist(), strict=True)
    ):
        item_ids[doc_idx].update(
            hit_ids[run_starts[run_idx] : run_starts[run_idx] + run_lengths[run_idx]]
        )
    return (
        positions - doc_indices,
        positions - doc_indices + lengths[run_starts][run_indices],
    )
