"""Start streaming queries that write to a store and resume from a checkpoint inside it."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studydock.sources.scratch import Scratch, is_local
from studydock.store.versioned import Store

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Starting a query temporarily changes the session config, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


def start(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Scratch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and a scratch directory.

    With an interval such as '1 minute' the query keeps running; otherwise it processes the
    available data and stops. Failed batches are replayed, so `process_batch` must be idempotent.
    """

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        with Scratch(store.spark) as scratch:
            process_batch(batch, scratch)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", store.folder.path("stream_checkpoint"))
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _QUERY_START_LOCK, _stream_defaults(store.spark):
        return writer.trigger(**trigger).start()


def bitmap_block(col_name: str) -> Column:
    """Return an integer's 64-bit block index. Use with `bitmap_mask` to encode sets as bitmaps.

    Bitmap aggregation is idempotent, so duplicates are eliminated before the shuffle.
    """
    return F.shiftright(col_name, 6)


def bitmap_mask(col_name: str) -> Column:
    """Return an integer's bit mask within its bitmap block."""
    return F.expr(f"shiftleft(1L, int({col_name} & 63))")


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = {
        # Without a watermark, state grows without bound and must be kept on disk.
        f"{_STATE_STORE_PREFIX}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    # The checkpoint pins the partition count, so it must not depend on a cluster's current size.
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
