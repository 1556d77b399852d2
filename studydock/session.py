"""Spark session setup and the settings that the jobs rely on."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # An object with duplicate keys is still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads pass explicit file paths, and Spark would otherwise run one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Cap Arrow batches of pages and documents, which both the JVM and Python hold off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# For sessions that the library starts itself. Results do not depend on these.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A load runs dozens of plans; keep their generated code cached for the next load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream would otherwise get its own class loader and recompile all its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 12


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings without overriding values already set on the session."""
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("studydock")
    builder = builder.config(map=STARTUP_SETTINGS | (settings or {}))
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so that small jobs use idle cores.

    All actions finish before the first failure is raised. They inherit the caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
