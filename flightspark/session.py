"""Spark session configuration and helpers for running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_JOIN_KEY: "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without this, a duplicate JSON key in any state vector element makes the entire feed response unparseable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Prevent long-running streams from accumulating checkpoints of completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One ingest run generates several hundred classes. Caching them all avoids recompilation on later runs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName("flightspark").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Let AQE split skewed join partitions even if it adds a shuffle, unless the option is already set."""
    if spark.conf.get(FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_KEY, "true")


@contextmanager
def hash_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily prefer shuffled hash joins to sort-merge joins when every partition of one side is small.

    Small tables are still broadcast, and a threshold already set on the session is preserved.
    """
    if spark.conf.get(HASH_JOIN_THRESHOLD_KEY, None) is not None:
        yield
        return
    spark.conf.set(HASH_JOIN_THRESHOLD_KEY, "64m")
    try:
        yield
    finally:
        spark.conf.unset(HASH_JOIN_THRESHOLD_KEY)


def memory_per_core_mb(spark: SparkSession) -> int:
    """Return the Spark-managed on-heap memory per core, in MiB."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    managed_bytes = sum(executor.totalOnHeapStorageMemory() for executor in executors)
    return managed_bytes // spark.sparkContext.defaultParallelism // 2**20


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits actions to a thread pool so that small jobs run concurrently.

    On exit, waits for all actions to finish and raises the first error in submission order.
    """
    futures: list[Future] = []

    def submit(action: Callable, *args) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()
