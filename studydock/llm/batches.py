"""Process text in Python in size-limited batches, leaving the other columns in the JVM."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from studydock.llm.arrays import changes, offsets
from studydock.llm.frames import temp_column_name

# Target text size per batch. A batch can exceed it by at most one document.
BATCH_BYTES = 2 << 20


def text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield each batch's row slice and complete UTF-8 texts, treating nulls as empty."""
    texts = texts.cast(pa.large_binary())
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(changes(byte_offsets // batch_bytes)), len(texts)]
    ):
        yield slice(start, end), [text or b"" for text in texts[start:end].to_pylist()]
    # Workers are reused across tasks, and Arrow's pooled memory counts toward the executor's limit.
    pa.default_memory_pool().release_unused()


def row_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Apply `text_batches` to a partition's `text` column, yielding each batch's rows and texts."""
    for batch in batches:
        for row_slice, texts in text_batches(batch["text"], batch_bytes):
            yield batch[row_slice], texts


def with_text_columns(
    df: DataFrame,
    text_col: str,
    batch_fn: Callable[[list[bytes]], list],
    output_schema: pa.Schema,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in `output_schema`.

    `batch_fn` takes a batch of texts and returns one array per output column.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in text_batches(batch, batch_bytes):
                yield pa.record_batch(
                    batch_fn(texts), schema=output_schema
                ).to_struct_array()

    # Marked nondeterministic only to stop Spark re-evaluating the UDF for a filter on its result.
    batch_udf = F.arrow_udf(
        process_batches, from_arrow_schema(output_schema)
    ).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, batch_udf(F.col(text_col).cast("string")))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


class WorkerBroadcast:
    """A broadcast value pickled with its code and cached for the life of each Python worker."""

    def __init__(self, spark: SparkSession, value):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]
