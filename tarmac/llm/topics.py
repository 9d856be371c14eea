"""Coarse topic assignment for an unlabelled corpus, using latent semantic analysis over all documents.

Each text is feature-hashed into a short vector of word counts. The principal axes of within-language variance define
the topics, and a text is assigned the axis and sign of its largest absolute projection. Outer products are summed as
integers in a single pass, so the topics are deterministic regardless of partitioning or task retries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    lit,
    spark_partition_id,
    xxhash64,
)

from tarmac.llm.arrays import (
    BATCH_BYTES,
    flatten_bytes,
    split_lowercase_words,
    sizes_to_segment_ids,
    apply_text_udf,
    iter_batch_slices,
    splitmix64,
    to_struct_array,
)
from tarmac.llm.corpus import sanitize_text, with_struct_fields

DIRECTIONS = 4

_VECTOR_DIM = 128
_VECTOR_NORM = 100

# Each of the most frequent languages gets its own group and mean vector. All other languages share one group.
_LANGUAGE_GROUPS = 64

# Number of reducer tasks that merge the per-partition sums.
_NUM_REDUCERS = 8

# Shorter words are mostly stop words. A word is hashed by its length and this many bytes from each end.
_MIN_WORD_LENGTH = 4


def with_topics(docs: DataFrame, directions: int = DIRECTIONS) -> DataFrame:
    """Add each text's word count as ``n_tokens``, and a learned ``topic`` unless that column already exists.

    Topics are labelled by axis and sign, such as "2+". Texts with no word of at least four bytes, including null and
    empty texts, get a null topic. Long texts are not truncated, duplicate rows are each counted, and empty input gives
    empty output. Other columns are preserved, but an existing ``n_tokens`` column is overwritten.
    """
    if "topic" in map(str.lower, docs.columns):
        word_counts = apply_text_udf(
            lambda texts: to_struct_array(n_tokens=split_lowercase_words(texts)[1]),
            "n_tokens bigint",
            sanitize_text(),
        )
        return with_struct_fields(docs, word_counts)

    mean, axes = _learn_axes(docs, directions)
    labels = pa.array(
        [f"{axis}{sign}" for sign in "+-" for axis in range(1, directions + 1)]
    )

    def assign_topics(texts: pa.Array) -> pa.Array:
        vectors, num_words = _vectorise_texts(texts)
        projections = vectors @ axes - mean @ axes
        topic_indices = pa.array(
            np.hstack([projections, -projections]).argmax(axis=1),
            mask=~vectors.any(axis=1),
        )
        return to_struct_array(n_tokens=num_words, topic=labels.take(topic_indices))

    return with_struct_fields(
        docs,
        apply_text_udf(assign_topics, "n_tokens bigint, topic string", sanitize_text()),
    )


def _vectorise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's signed feature-hashed vector, scaled to a fixed norm and rounded, and its word count."""
    words, num_words = split_lowercase_words(texts)
    data, offsets = flatten_bytes(words)
    content_words = np.flatnonzero(np.diff(offsets) >= _MIN_WORD_LENGTH)
    starts = offsets[content_words]
    ends = offsets[content_words + 1]
    four_grams = np.ndarray(max(len(data) - 3, 0), "<u4", data, strides=(1,))
    hashes = splitmix64(
        (four_grams[starts] + ends - starts) << 32 | four_grams[ends - _MIN_WORD_LENGTH]
    ).view(np.int64)
    counts = np.bincount(
        sizes_to_segment_ids(num_words)[content_words] * _VECTOR_DIM
        + hashes % _VECTOR_DIM,
        np.sign(hashes),
        len(texts) * _VECTOR_DIM,
    )
    counts = counts.reshape(len(texts), _VECTOR_DIM)
    return (
        np.rint(
            _VECTOR_NORM
            * counts
            / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
        ),
        num_words,
    )


def _learn_axes(docs: DataFrame, directions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and integer-quantised axes with high within-language and low between-language variance."""
    language_hash = xxhash64("lang" if "lang" in docs.columns else lit(0))
    texts = docs.select(sanitize_text().alias("text"), language_hash.alias("language"))
    top_languages = (
        texts.groupBy("language")
        .count()
        .orderBy(desc("count"), "language")
        .take(_LANGUAGE_GROUPS - 1)
    )
    top_hashes = lit([row.language for row in top_languages]).cast("array<bigint>")
    texts = texts.withColumn("language", array_position(top_hashes, col("language")))
    partial_sums = texts.mapInArrow(_sum_products, "sums binary").withColumn(
        "task", spark_partition_id()
    )
    merged_sums = (
        partial_sums.repartitionById(_NUM_REDUCERS, "task")
        .mapInArrow(_merge_partial_sums, "sums binary")
        .toArrow()
    )
    products, language_stats = np.split(
        _unpack_and_sum(merged_sums.to_batches()).astype(float), [_VECTOR_DIM]
    )

    sums = language_stats[:, :-1]
    doc_counts = np.maximum(language_stats[:, -1:], 1)
    mean = sums.sum(axis=0) / max(language_stats[:, -1].sum(), 1)
    group_mean_products = (sums / doc_counts).T @ sums
    within_scatter = products[:, :-1] - group_mean_products
    between_scatter = group_mean_products - np.outer(mean, sums.sum(axis=0))
    axes = np.linalg.eigh(within_scatter - between_scatter)[1][:, ::-1][:, :directions]
    return mean, np.rint(
        2**16 * axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(directions)])
    )


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (vector, one-hot language group) and (vector, 1) over a partition's texts."""
    sums = _unpack_and_sum([])
    for batch in batches:
        for row_slice in iter_batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            vectors, _ = _vectorise_texts(batch["text"][row_slice])
            language_one_hot = np.eye(_LANGUAGE_GROUPS)[
                batch["language"][row_slice].to_numpy()
            ]
            sums += (
                np.hstack([vectors, language_one_hot]).T
                @ np.c_[vectors, np.ones(len(vectors))]
            ).astype(np.int64)
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"sums": [_unpack_and_sum(batches).tobytes()]})


def _unpack_and_sum(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    total = np.zeros((_VECTOR_DIM + _LANGUAGE_GROUPS, _VECTOR_DIM + 1), np.int64)
    for packed in (packed for batch in batches for packed in batch["sums"].to_pylist()):
        total += np.frombuffer(packed, np.int64).reshape(total.shape)
    return total
