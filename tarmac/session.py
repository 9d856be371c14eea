"""Spark session setup, runtime configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import copy_context
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split a skewed join key across tasks, even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep Arrow batches small to bound Python worker memory on wide rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The streams accept arbitrarily late data, so their state outgrows the heap and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Target average rows per task for a job's largest table, even if the session is configured with fewer partitions.
ROWS_PER_SHUFFLE_PARTITION = 2_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("tarmac")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply each setting in ``RUNTIME_DEFAULTS`` that is not already set on the session."""
    for name, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override runtime settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions_for(
    spark: SparkSession, row_count: int
) -> AbstractContextManager:
    """Return a context manager that ensures at least one shuffle partition per ``ROWS_PER_SHUFFLE_PARTITION`` rows.

    Adaptive query execution only coalesces partitions, and sizes them by compressed bytes, which take twenty times as
    much memory once sorted or grouped. Coalescing therefore stays on only if the core count alone yields enough tasks.
    """
    required_partitions = ceil(row_count / ROWS_PER_SHUFFLE_PARTITION)
    configured_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if required_partitions <= min(
        configured_partitions, spark.sparkContext.defaultParallelism
    ):
        return nullcontext()
    return overridden(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: str(
                max(required_partitions, configured_partitions)
            ),
            _COALESCE_PARTITIONS_KEY: "false",
        },
    )


def concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
