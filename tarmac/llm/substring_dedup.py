"""Exact substring deduplication across documents, using a depth-limited radix sort of all suffixes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tarmac.llm.arrays import flatten_bytes, concat_ranges, group_offsets, splitmix64
from tarmac.llm.corpus import (
    let,
    releasing_shuffles,
    estimate_shuffle_partitions,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from tarmac.llm.suffixes import Segments, max_run_length, window_hashes, window_runs
from tarmac.sources.scratch import materialize, materialize_measured

WINDOW_BYTES = 50

# Target number of suffixes per bucket. A task holds one bucket in memory at a time.
BUCKET_SUFFIXES = 4 << 20

# Maximum bucket count, which also bounds the size in bits of the skewed-bucket bitmap sent to tasks.
_MAX_BUCKETS = 1 << 26

# Maximum number of blocks per batch of segments. With more, blocks would be too small to compress well or to
# amortise their overhead, so larger bucket counts are radix-partitioned over several passes.
FAN_OUT = 1 << 13

# A bucket is skewed if it exceeds this multiple of the expected segment count.
_SKEW_FACTOR = 2

# Segments overlap and carry position metadata, so the partition count estimated for the text is scaled by this factor.
_TASK_FACTOR = 2

_MAX_ID = (1 << 63) - 1
_REPEATS_SCHEMA = "doc bigint, variant bigint, start int, end int"
_BUCKETED_SCHEMA = f"bucket bigint, places binary, text binary, {_REPEATS_SCHEMA}"
_BLOCK_FIELDS = {"bucket": pa.int64(), "places": pa.binary(), "text": pa.binary()}


@releasing_shuffles
def remove_repeated_passages(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of ``window_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal ``[start, end)`` byte ranges) and ``kept_bytes``,
    which may contain partial characters. Matches are computed on the original input and never span documents.

    Null text is treated as empty and a null id as the largest id. Rows that share an id are not deduplicated against
    each other, so duplicate rows get the same result. Empty input gives empty output. Other columns are preserved
    unless an added column has the same name. Long texts are partitioned in batches like any others.
    """
    if min(window_bytes, bucket_suffixes) < 1 or fan_out < 2:
        raise ValueError(
            "Windows and buckets cannot be empty, and the fan-out must be at least 2"
        )
    key_col, variant_col, spans_col = (
        unique_column_name(docs, name) for name in ("key", "variant", "spans")
    )
    keyed = docs.withColumn(
        key_col, coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    )
    fingerprint = xxhash64(sanitize_text())
    id_stats = keyed.groupBy(col(key_col).alias("doc")).agg(
        F.sum(octet_length(sanitize_text())).alias("size"),
        (F.min(fingerprint) < F.max(fingerprint)).alias("shared"),
    )
    id_stats, metrics = materialize_measured(id_stats, size=F.sum("size"))
    # Suffixes only need a fingerprint of their source text when different texts share an id.
    shared_ids = materialize(id_stats.where("shared").select("doc", "shared")).toDF(
        key_col, variant_col
    )
    keyed = keyed.join(shared_ids, key_col, "left").withColumn(
        variant_col, when(col(variant_col), fingerprint).otherwise(0)
    )

    texts = keyed.select(key_col, variant_col, sanitize_text()).toDF(
        "doc", "variant", "text"
    )
    total_bytes = metrics["size"] or 0
    num_partitions = _TASK_FACTOR * estimate_shuffle_partitions(
        docs.sparkSession, total_bytes
    )
    num_buckets = min(
        max(ceil(total_bytes / bucket_suffixes), num_partitions), _MAX_BUCKETS
    )
    duplicate_spans = _BucketSort(
        window_bytes, num_buckets, bucket_suffixes, fan_out
    ).find_repeats(texts, num_partitions)
    merged_spans = materialize(_merge_overlaps(duplicate_spans)).toDF(
        key_col, variant_col, spans_col
    )

    removed_spans = coalesce(col(spans_col), array())
    result = let(
        sanitize_text().cast("binary"),
        lambda text: let(removed_spans, lambda spans: _remove_spans(text, spans)),
    )
    return with_struct_fields(
        keyed.join(merged_spans, [key_col, variant_col], "left"), result
    ).drop(key_col, variant_col, spans_col)


def _merge_overlaps(duplicate_spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per text with its sorted spans."""
    window_spec = Window.partitionBy("doc", "variant").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_id = count_if("opens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = duplicate_spans.withColumn(
        "opens", col("start") > prev_max_end
    ).withColumn("span", span_id)
    spans = numbered.groupBy("doc", "variant", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc", "variant").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    kept_slices = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(text)),
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    num_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return struct(
        length(text).cast("bigint").alias("n_bytes"),
        num_removed.cast("bigint").alias("n_removed"),
        spans.alias("removed_spans"),
        concat_ws("", kept_slices).cast("binary").alias("kept_bytes"),
    )


@dataclass(frozen=True)
class _BucketSort:
    depth: int
    buckets: int
    bucket_suffixes: int
    fan_out: int
    crowded: np.ndarray = field(default=None, repr=False)

    @property
    def usual_segments(self) -> int:
        return ceil(2 * self.bucket_suffixes / (max_run_length(self.depth) + 1))

    @property
    def strides(self) -> list[int]:
        """The number of consecutive buckets per block in each shuffle pass. The last pass always has stride 1."""
        num_passes = next(n for n in count(1) if self.fan_out**n >= self.buckets)
        return [
            ceil(self.buckets ** (1 / num_passes)) ** digit
            for digit in reversed(range(num_passes))
        ]

    def find_repeats(self, texts: DataFrame, num_partitions: int) -> DataFrame:
        """Return the spans of each text covered by windows that occur in earlier documents. Spans may overlap.

        An initial scan detects buckets skewed by a frequent minimizer. Their windows are partitioned individually
        by a hash of their full content, and duplicate windows are combined map-side before the shuffle.

        Which duplicates are combined depends on row order, so every pass sorts its input. A retried task then
        produces exactly the same shuffle output as the original attempt.
        """
        bucket_sizes = texts.select("text").mapInArrow(
            self._measure, "bucket bigint, runs bigint"
        )
        bucket_sizes = bucket_sizes.groupBy("bucket").agg(F.sum("runs").alias("runs"))
        skewed_buckets = bucket_sizes.where(
            col("runs") > _SKEW_FACTOR * self.usual_segments
        )
        bitmap_words = (
            skewed_buckets.groupBy(expr("bucket DIV 64"))
            .agg(expr("bit_or(shiftleft(1L, int(bucket % 64)))"))
            .toArrow()
        )
        skew_bitmap = np.zeros(self.buckets // 64 + 1, np.int64)
        skew_bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()

        first_stride, *remaining_strides = self.strides
        partition_texts = partial(
            replace(self, crowded=skew_bitmap)._deal_texts, first_stride
        )
        bucketed = texts.sortWithinPartitions("doc", "variant").mapInArrow(
            partition_texts, _BUCKETED_SCHEMA
        )
        for stride in remaining_strides:
            shuffled = bucketed.repartition(
                num_partitions, "bucket"
            ).sortWithinPartitions("bucket", "places")
            bucketed = shuffled.mapInArrow(
                partial(self._deal_blocks, stride), _BUCKETED_SCHEMA
            )
        return (
            bucketed.repartition(num_partitions, "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(self._sort, _REPEATS_SCHEMA)
        )

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self.buckets).astype(np.int64)

    def _measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if hashes := [
                hashes
                for *_, hashes in window_runs(*flatten_bytes(batch["text"]), self.depth)
            ]:
                bucket_ids, run_counts = np.unique(
                    self._bucket_of(np.concatenate(hashes)), return_counts=True
                )
                yield pa.record_batch({"bucket": bucket_ids, "runs": run_counts})

    def _segments(self, batch: pa.RecordBatch) -> Iterator[Segments]:
        data, offsets = flatten_bytes(batch["text"])
        doc_ids = batch["doc"].to_numpy()
        variants = batch["variant"].to_numpy()
        for runs in window_runs(data, offsets, self.depth):
            starts, lengths, hashes = runs
            bucket_ids = self._bucket_of(hashes)
            if (
                is_skewed := (self.crowded[bucket_ids // 64] >> (bucket_ids % 64)) & 1
                == 1
            ).any():
                skewed_starts = concat_ranges(starts[is_skewed], lengths[is_skewed])
                single_window_runs = (
                    skewed_starts,
                    np.ones_like(skewed_starts),
                    window_hashes(data, skewed_starts, self.depth),
                )
                runs = [
                    np.concatenate([run[~is_skewed], single])
                    for run, single in zip(runs, single_window_runs, strict=True)
                ]
            if len(starts):
                yield Segments.cut(
                    data, offsets, doc_ids, variants, runs, self.depth, self.buckets
                )

    def _deal_texts(
        self, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return self._deal(
            stride,
            (segments for batch in batches for segments in self._segments(batch)),
        )

    def _deal_blocks(
        self, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()

        def unpack_batches() -> Iterator[Segments | pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pc.is_null(batch["text"]))
                for block in batch.select(list(_BLOCK_FIELDS)).drop_null().to_pylist():
                    yield Segments.unpack(
                        block["places"], block["text"], self.depth, decompressor
                    )

        return self._deal(stride, unpack_batches())

    def _deal(
        self, stride: int, parts: Iterable[Segments | pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Buffer segments and partition them into blocks. Duplicate spans from earlier passes are yielded unchanged."""
        buffer, num_buffered = [], 0
        for part in parts:
            if isinstance(part, pa.RecordBatch):
                yield part
                continue
            buffer.append(part)
            num_buffered += len(part)
            if num_buffered >= self.usual_segments:
                yield from self._blocks(Segments.join(buffer), stride)
                buffer, num_buffered = [], 0
        if buffer:
            yield from self._blocks(Segments.join(buffer), stride)

    def _blocks(self, segments: Segments, stride: int) -> list[pa.RecordBatch]:
        """Pack segments into one block per ``stride`` buckets. Known duplicates are emitted as spans, without text.

        The bucket key is salted per batch within the stride, to spread the blocks across tasks in the next pass.
        """
        salt = (
            int(splitmix64(segments.places["doc"] ^ segments.places["start"]).sum())
            % stride
        )
        salted_buckets = segments.places["bucket"] // stride * stride + salt
        is_duplicate = segments.copies()
        duplicate_spans = pa.table(self._stretches(segments.places[is_duplicate]))
        duplicate_spans = duplicate_spans.append_column(
            "bucket", [segments.places["doc"][is_duplicate]]
        )

        remaining = np.flatnonzero(~is_duplicate)
        compressor = zstandard.ZstdCompressor(level=1)
        rows = [
            (bucket, *segments.take(remaining[indices]).pack(compressor))
            for bucket, indices in _group_indices(salted_buckets[remaining])
        ]
        blocks = pa.table(
            list(zip(*rows, strict=True)), schema=pa.schema(_BLOCK_FIELDS)
        )
        return pa.concat_tables(
            [blocks, duplicate_spans], promote_options="default"
        ).to_batches()

    def _sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        current_bucket = None
        buffer = []
        free_capacity = 0
        for batch in batches:
            is_duplicate = pc.is_null(batch["text"])
            yield batch.drop_columns(list(_BLOCK_FIELDS)).filter(is_duplicate)
            blocks = (
                batch.select(list(_BLOCK_FIELDS))
                .filter(pc.invert(is_duplicate))
                .to_pylist()
            )
            for bucket, bucket_blocks in groupby(
                blocks, key=lambda block: block["bucket"]
            ):
                if bucket != current_bucket:
                    yield from self._sort_bucket(buffer)
                    current_bucket = bucket
                    buffer = []
                    free_capacity = _SKEW_FACTOR * self.usual_segments
                for block in bucket_blocks:
                    buffer.append(
                        Segments.unpack(
                            block["places"], block["text"], self.depth, decompressor
                        )
                    )
                    free_capacity -= len(buffer[-1])
                    # Every task may send the same window, so keep only its earliest occurrence when the buffer fills.
                    if free_capacity < 0:
                        buffer = [(yield from self._without_copies(buffer))]
                        free_capacity = max(self.usual_segments, len(buffer[0]))
        yield from self._sort_bucket(buffer)

    def _without_copies(self, parts: list[Segments]):
        """Yield the spans of duplicate segments and return the remaining segments."""
        segments = Segments.join(parts)
        is_duplicate = segments.copies()
        yield self._stretches(segments.places[is_duplicate])
        return segments.take(np.flatnonzero(~is_duplicate))

    def _sort_bucket(self, parts: list[Segments]) -> Iterator[pa.RecordBatch]:
        if parts:
            segments = yield from self._without_copies(parts)
            sub_buckets = _group_indices(segments.places["lane"])
            yield self._stretches(
                np.concatenate(
                    [segments.take(indices).repeats() for _, indices in sub_buckets]
                )
            )

    def _stretches(self, positions: np.ndarray) -> pa.RecordBatch:
        columns = {
            name: np.ascontiguousarray(positions[name])
            for name in ("doc", "variant", "start")
        }
        return pa.record_batch(
            {
                **columns,
                "end": positions["start"] + positions["windows"] + self.depth - 1,
            }
        )


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    for start, end in pairwise(group_offsets(keys[order])):
        yield int(keys[order[start]]), order[start:end]
