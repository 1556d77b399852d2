"""Pack tokenized documents into fixed-length training sequences.

`chunk_documents` tokenizes and chunks the text, `pack_chunks` assigns each chunk a sequence and
offset, and `assemble_sequences` concatenates the token ids. Packing uses first-fit decreasing, run
independently within random groups of bounded size.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studydock.llm.batches import WorkerBroadcast, row_batches
from studydock.llm.frames import temp_column_name
from studydock.llm.tokens import TOKEN_DTYPE, Encoder

# Larger groups pack slightly more efficiently; a task holds one group in memory at a time.
CHUNKS_PER_GROUP = 4096

# Bytes of text tokenized per batch. Kept small because a worker also holds the tokenizer and its cache.
ENCODED_BATCH_BYTES = 1 << 20


def pack_documents(
    documents: DataFrame, encoder: Encoder, capacity: int, end_id: int, seed: int = 0
) -> DataFrame:
    """Chunk and pack all documents, returning the columns of `chunk_documents` and `pack_chunks`."""
    chunks = chunk_documents(documents, encoder, capacity, end_id)
    return pack_chunks(
        chunks, capacity, estimate_group_count(documents, capacity), seed
    )


def estimate_group_count(documents: DataFrame, capacity: int) -> int:
    """Estimate the number of packing groups, assuming the worst case of one token per byte."""
    byte_length = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0))
    max_chunks = (
        documents.agg(F.sum(F.floor(byte_length / capacity) + 1)).first()[0] or 1
    )
    return math.ceil(max_chunks / CHUNKS_PER_GROUP)


def chunk_documents(
    documents: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of `capacity` plus a remainder.

    Returns doc_id, start, length, doc_tokens and `ids` (little-endian uint32 token ids). A document
    that fits in a sequence is never split. A null or empty text yields only `end_id`. Every row is
    a separate document, even if its doc_id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    broadcast_encoder = WorkerBroadcast(documents.sparkSession, encoder)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        partial(
            _tokenize_and_chunk,
            encoder=broadcast_encoder,
            capacity=capacity,
            end_id=end_id,
        ),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, n_groups: int, seed: int = 0
) -> DataFrame:
    """Assign each chunk (doc_id, start, length, ...) a `sequence_id` and an `offset` within it.

    Chunks are hash-partitioned into groups, so a huge document or source is spread across all of
    them and the result is independent of input partitioning. Ties in length are broken by doc_id
    and start. A sequence's id is its group id times 2^32 plus its index within the group.
    """
    chunks = chunks.drop("sequence_id", "offset")
    group_col = temp_column_name()
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_group(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        bins, offsets = first_fit(table["length"].to_pylist(), capacity)
        sequence_ids = (table[group_col][0].as_py() << 32) + np.array(bins, np.int64)
        table = table.drop_columns(group_col).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return table.append_column("offset", pa.array(offsets, pa.int64()))

    with_group_id = chunks.withColumn(
        group_col, F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start"), n_groups)
    )
    return with_group_id.groupBy(group_col).applyInArrow(pack_group, schema)


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, chunk `offsets` and the padded `ids`.

    Sequences are padded to `capacity`, unless their length is a power of two.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_ids = F.rpad(
        "ids",
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded_ids)
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Run first-fit bin packing and return each item's bin index and offset within the bin.

    The bins are the leaves of a tournament tree whose nodes store the maximum free space in their
    subtree, so finding and updating the first bin that fits takes logarithmic time.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece is longer than {capacity} tokens.")
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch],
    encoder: WorkerBroadcast,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    end_token = np.array(end_id, TOKEN_DTYPE).tobytes()
    chunk_bytes = capacity * TOKEN_DTYPE.itemsize
    for batch, texts in row_batches(batches, ENCODED_BATCH_BYTES):
        encoded_docs = [ids + end_token for ids in encoder.value.encode(texts)]
        splits = [
            (row, start)
            for row, ids in enumerate(encoded_docs)
            for start in range(0, len(ids), chunk_bytes)
        ]
        row_indices, starts = np.array(splits).T
        doc_bytes = np.array([len(ids) for ids in encoded_docs])[row_indices]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts // TOKEN_DTYPE.itemsize,
                "length": np.minimum(doc_bytes - starts, chunk_bytes)
                // TOKEN_DTYPE.itemsize,
                "doc_tokens": doc_bytes // TOKEN_DTYPE.itemsize,
                "ids": [
                    encoded_docs[row][start : start + chunk_bytes]
                    for row, start in splits
                ],
            }
        )
