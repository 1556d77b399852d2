"""Deduplicate passages across documents, keeping them in the earliest document.

1. Recompression assigns each word window an anchor, a high-level symbol shared by identical
   windows. Only the anchors (about one per four words) are shuffled to find duplicates.
2. Candidate windows with a shared anchor are verified: they are shuffled by a fingerprint of all
   their words to find the earliest document containing each window.
3. The words in these windows are removed from all later documents.

Both shuffles use packed records and map-side aggregation. Each batch resolves its own duplicates
locally and sends one record per key to that key's bucket, regardless of key frequency.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.llm.arrays import (
    changes,
    combine_hashes,
    merge_spans,
    mix64,
    expand_ranges,
    find_runs,
)
from studydock.llm.batches import row_batches
from studydock.llm.recompression import MAX_WINDOW, window_anchors
from studydock.llm.words import Words, split_words

# Target input text size per bucket. A task holds one bucket's records in memory at a time.
BUCKET_TEXT_BYTES = 8 << 20

# Both record types represent `windows` consecutive windows beginning at word `start`. A `settled`
# record is a known duplicate. Additional key bits are implied by the bucket; anchor collisions
# only add verification work.
_LOCATION_FIELDS = [
    ("doc_id", "i8"),
    ("start", "i4"),
    ("windows", "i4"),
    ("settled", "?"),
]
_ANCHOR_DTYPE = np.dtype([("key", "u4"), *_LOCATION_FIELDS])
_WINDOW_DTYPE = np.dtype([("key", "u8"), ("check", "u4"), *_LOCATION_FIELDS])


def remove_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove all words covered by a window that also occurs in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input, so removals do not cascade. Passages repeated only within one document are kept.
    Returns doc_id, n_words, n_removed and `text`, the remaining words joined by single spaces.

    Null text is treated as empty, and texts shorter than the window keep all their words. Rows with
    a null doc_id are dropped. Rows are deduplicated by doc_id, keeping the maximum text. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must have 1 to {MAX_WINDOW} words.")
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    options = {
        "window": window,
        "buckets": max(parallelism, math.ceil(total_bytes / BUCKET_TEXT_BYTES)),
    }

    # All three steps reuse this shuffle of the texts.
    texts = (
        rows.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    anchor_marks = _collect_marks(
        texts, partial(_emit_anchor_records, **options), _find_shared_anchors
    )
    candidates = texts.join(anchor_marks, "doc_id")
    duplicate_marks = _collect_marks(
        candidates, partial(_emit_window_records, **options), _find_duplicate_windows
    )
    return texts.join(duplicate_marks, "doc_id", "left").mapInArrow(
        partial(_remove_marked_windows, window=window),
        "doc_id long, n_words long, n_removed long, text string",
    )


def _collect_marks(
    texts: DataFrame, map_fn: Callable, reduce_fn: Callable
) -> DataFrame:
    """Collect `marks` (start, windows) per doc_id for the records selected by `reduce_fn`."""
    buckets = texts.mapInArrow(map_fn, "bucket long, records binary").groupBy("bucket")
    marks = buckets.applyInArrow(reduce_fn, "doc_id long, start int, windows int")
    marks_agg = F.collect_list(F.struct("start", "windows")).alias("marks")
    return marks.repartition("doc_id").groupBy("doc_id").agg(marks_agg)


def _emit_anchor_records(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in row_batches(batches):
        words = split_words(texts)
        starts = words.window_starts(window)
        anchors = window_anchors(words.hashes(), window)[starts]
        doc_indices = np.repeat(
            np.arange(len(texts)), np.maximum(words.counts() - window + 1, 0)
        )
        run_starts, run_lengths = find_runs(anchors, doc_indices)
        order = np.argsort(anchors[run_starts])
        anchor_hashes = mix64(anchors[run_starts[order]])
        records = _build_records(
            _ANCHOR_DTYPE, batch, words, starts[run_starts[order]], run_lengths[order]
        )
        is_first = changes(anchor_hashes)
        records["settled"] = ~(is_first & np.roll(is_first, -1))
        records["key"] = np.where(is_first, anchor_hashes, 0)
        yield _serialize_buckets(
            records,
            np.where(is_first, anchor_hashes >> 32, _document_bucket_key(records))
            % buckets,
        )


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    records = _deserialize_bucket(bucket, _ANCHOR_DTYPE)
    order = np.argsort(records["key"])
    is_first = changes(records["key"][order])
    records["settled"][order[~(is_first & np.roll(is_first, -1))]] = True
    return _select_resolved_marks(records)


def _emit_window_records(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in row_batches(batches):
        words = split_words(texts)
        starts = np.flatnonzero(_is_marked(batch, words))
        doc_indices = words.owners(starts)
        key, checksum = _compute_fingerprints(words.hashes(), starts, window)
        first_indices, is_duplicate = _find_first_occurrences(
            key, checksum, batch["doc_id"].to_numpy()[doc_indices]
        )

        unresolved = _build_records(
            _WINDOW_DTYPE, batch, words, starts[first_indices], 1
        )
        unresolved["key"], unresolved["check"] = (
            key[first_indices],
            checksum[first_indices],
        )
        yield _serialize_buckets(unresolved, (checksum[first_indices] >> 32) % buckets)

        duplicate_starts = starts[is_duplicate]
        run_starts, run_lengths = find_runs(
            duplicate_starts - np.arange(len(duplicate_starts)),
            doc_indices[is_duplicate],
        )
        resolved = _build_records(
            _WINDOW_DTYPE, batch, words, duplicate_starts[run_starts], run_lengths
        )
        resolved["settled"] = True
        yield _serialize_buckets(resolved, _document_bucket_key(resolved) % buckets)


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    records = _deserialize_bucket(bucket, _WINDOW_DTYPE)
    unresolved_indices = np.flatnonzero(~records["settled"])
    _, is_duplicate = _find_first_occurrences(
        *(records[name][unresolved_indices] for name in ("key", "check", "doc_id"))
    )
    records["settled"][unresolved_indices] = is_duplicate
    return _select_resolved_marks(records)


def _remove_marked_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in row_batches(batches):
        words = split_words(texts)
        starts = _find_all_occurrences(words, _is_marked(batch, words), window)
        span_starts, span_ends = merge_spans(starts, starts + window)
        retained_indices = np.delete(
            np.arange(len(words.codes)),
            expand_ranges(span_starts, span_ends - span_starts),
        )
        bounds = np.searchsorted(retained_indices, words.bounds)
        word_lists = pa.LargeListArray.from_arrays(
            bounds, words.vocabulary.take(words.codes[retained_indices])
        )
        joined = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "n_removed": words.counts() - np.diff(bounds),
                "text": joined.cast(pa.binary()).view(pa.string()),
            }
        )


def _find_all_occurrences(
    words: Words, is_marked: np.ndarray, window: int
) -> np.ndarray:
    """Return the start positions of marked windows and identical windows in the same document."""
    marked_docs = np.unique(words.owners(np.flatnonzero(is_marked)))
    window_counts = words.counts()[marked_docs] - window + 1
    starts = expand_ranges(words.bounds[marked_docs], window_counts)
    key, checksum = _compute_fingerprints(words.hashes(), starts, window)
    doc_salt = mix64(np.repeat(marked_docs, window_counts).astype(np.uint64))
    order, group_starts, group_sizes = _group_by_fingerprint(
        key ^ doc_salt, checksum ^ doc_salt
    )
    starts = starts[order]
    return starts[
        np.repeat(np.logical_or.reduceat(is_marked[starts], group_starts), group_sizes)
    ]


def _compute_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, window: int
) -> list[np.ndarray]:
    """Compute two independent 64-bit hashes for each window."""
    num_windows = max(len(hashes) - window + 1, 0)
    columns = [hashes[offset : offset + num_windows] for offset in range(window)]
    return [
        combine_hashes(columns)[starts],
        combine_hashes(reversed(columns), seed=2)[starts],
    ]


def _group_by_fingerprint(
    key: np.ndarray, checksum: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sort indices that group equal fingerprints, plus each group's offset and size."""
    order = np.argsort(key)
    if (changes(checksum[order]) & ~changes(key[order])).any():
        order = np.lexsort((checksum, key))
    return order, *find_runs(key[order], checksum[order])


def _find_first_occurrences(
    key: np.ndarray, checksum: np.ndarray, doc_id: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one row index from each window's earliest document, and a mask of later documents' rows."""
    order, group_starts, group_sizes = _group_by_fingerprint(key, checksum)
    is_duplicate_sorted = doc_id[order] > np.repeat(
        np.minimum.reduceat(doc_id[order], group_starts), group_sizes
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = is_duplicate_sorted
    return (
        np.sort(
            np.minimum.reduceat(
                np.where(is_duplicate_sorted, len(order), order), group_starts
            )
        ),
        is_duplicate,
    )


def _is_marked(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Return a mask of the words that start a window covered by their document's `marks`."""
    marks = batch["marks"].flatten()
    doc_indices = pc.list_parent_indices(batch["marks"]).to_numpy()
    starts = words.bounds[doc_indices] + marks.field("start").to_numpy()
    is_marked = np.zeros(len(words.codes), bool)
    is_marked[expand_ranges(starts, marks.field("windows").to_numpy())] = True
    return is_marked


def _build_records(
    dtype: np.dtype,
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    window_counts,
) -> np.ndarray:
    records = np.zeros(len(starts), dtype)
    doc_indices = words.owners(starts)
    records["doc_id"] = batch["doc_id"].to_numpy()[doc_indices]
    records["start"], records["windows"] = (
        starts - words.bounds[doc_indices],
        window_counts,
    )
    return records


def _document_bucket_key(records: np.ndarray) -> np.ndarray:
    """Hash doc_id to get a bucket key for records that need no further comparison."""
    return mix64(records["doc_id"].astype(np.uint64))


def _serialize_buckets(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per bucket, byte-transposed for better compression."""
    order = np.argsort(buckets, kind="stable")
    starts, sizes = find_runs(buckets[order])
    byte_planes = records.view(np.uint8).reshape(-1, records.itemsize)[order].T
    blobs = [
        byte_planes[:, start : start + size].tobytes()
        for start, size in zip(starts, sizes, strict=True)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int64),
            "records": pa.array(blobs, pa.binary()),
        }
    )


def _deserialize_bucket(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    blobs = bucket["records"].to_pylist()
    byte_planes = [
        np.frombuffer(blob, np.uint8).reshape(dtype.itemsize, -1) for blob in blobs
    ]
    return np.ascontiguousarray(np.hstack(byte_planes).T).view(dtype).ravel()


def _select_resolved_marks(records: np.ndarray) -> pa.Table:
    is_resolved = records["settled"]
    return pa.table(
        {name: records[name][is_resolved] for name in ("doc_id", "start", "windows")}
    )
