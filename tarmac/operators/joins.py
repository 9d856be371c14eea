"""Skew-tolerant joins and join prefilters."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, expr

from tarmac.operators.bloom import FILTER_BYTES, BloomFilter
from tarmac.session import overridden

# Maximum number of 8-byte row fingerprints to broadcast directly. Larger batches use a Bloom filter.
MOST_FINGERPRINTS = 2_000_000

# Maximum row count for broadcasting a table of known size (roughly 10 MB).
MOST_BROADCAST_ROWS = 50_000

# A Bloom filter with a higher false positive rate is not worth building.
_MAX_FALSE_POSITIVE_RATE = 0.5

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if its measured size is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only when both sides come directly from a shuffle, which is not true of a table just
    aggregated by the join key. Passing the key through ``explode`` forces a separate shuffle of the table.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        table.withColumn(join_keys[0], explode(array(join_keys[0]))), join_keys, how
    )


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast or sort-merge join based on row count rather than compressed file size."""
    return table.hint("broadcast" if row_count <= MOST_BROADCAST_ROWS else "merge")


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits broadcast joins to those chosen by AQE or explicitly hinted.

    Spark's static estimates use compressed file sizes and ignore ``explode``, so they can be 100 times too low.
    """
    threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None) or spark.conf.get(
        _BROADCAST_THRESHOLD_KEY
    )
    return overridden(
        spark, {_AQE_BROADCAST_THRESHOLD_KEY: threshold, _BROADCAST_THRESHOLD_KEY: "-1"}
    )


def prefilter_by_batch(
    table: DataFrame, batch: DataFrame, batch_size: int, columns: Sequence[str]
) -> DataFrame:
    """Drop rows of a large table that cannot match a batch of ``batch_size`` rows on ``columns``.

    The table is scanned but not shuffled. False positives may remain, so follow up with an exact comparison.
    """
    if batch_size > MOST_FINGERPRINTS:
        return bloom_filter_by_batch(table, batch, batch_size, columns)
    fingerprint = _fingerprint(table, columns)
    batch_fingerprints = broadcast(batch.select(fingerprint.alias("_fingerprint")))
    return table.join(
        batch_fingerprints, fingerprint == col("_fingerprint"), "left_semi"
    )


def bloom_filter_by_batch(
    table: DataFrame,
    batch: DataFrame,
    batch_size: int,
    columns: Sequence[str],
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Like ``prefilter_by_batch``, using a Bloom filter of at most ``filter_bytes``. No-op if it would saturate."""
    bloom = BloomFilter.sized_for(batch_size, filter_bytes)
    if bloom.error_rate(batch_size) > _MAX_FALSE_POSITIVE_RATE:
        return table
    fingerprint = _fingerprint(table, columns)
    return bloom.screen(table, fingerprint, bloom.build(batch, fingerprint))


def anti_join_batch(
    table: DataFrame, batch: DataFrame, batch_size: int, key: str
) -> DataFrame:
    """Anti-join a large table against a batch of ``batch_size`` rows on a numeric ``key``.

    There is no shuffle if the batch keys can be broadcast. Otherwise only rows that match a Bloom filter are shuffled.
    """
    batch_keys = batch.select(key)
    if batch_size <= MOST_FINGERPRINTS:
        return table.join(broadcast(batch_keys), key, "left_anti").select(
            *table.columns
        )
    bloom = BloomFilter.sized_for(batch_size)
    fingerprint = _fingerprint(table, [key])
    blocks = bloom.build(batch_keys, fingerprint)
    unmatched, candidates = (
        bloom.screen(table, fingerprint, blocks, how)
        for how in ("left_anti", "left_semi")
    )
    return union_by_name([unmatched, candidates.join(batch_keys, key, "left_anti")])


def _fingerprint(table: DataFrame, columns: Sequence[str]) -> Column:
    types = dict(table.dtypes)
    return expr(
        f"xxhash64({', '.join(f'CAST({column} AS {types[column]})' for column in columns)})"
    )


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
