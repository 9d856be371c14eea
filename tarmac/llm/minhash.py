"""Shingle sets, b-bit MinHash signatures, and multi-index hashing for Hamming distance search."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, posexplode
from xxhash import xxh3_64_intdigest

from tarmac.llm.arrays import (
    to_list_array,
    split_lowercase_words,
    factorize_rows,
    sizes_to_offsets,
    sizes_to_segment_ids,
    iter_batch_slices,
    concat_ranges,
    group_offsets,
    segment_sums,
    splitmix64,
)

_MAX_SIGNATURE_LENGTH = 512
_SHINGLE_BATCH_SIZE = 1 << 16


class ShingleSets:
    """The set of ``width``-word shingles of each text. Two shingles share an id if and only if they are equal.

    A text shorter than ``width`` words has a single shingle of all its words, and a text without words has none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words, lengths = split_lowercase_words(texts)
        words = words.dictionary_encode()
        self._vocabulary = words.dictionary

        # Right-pad each text with word id 0, so that short texts still produce a full-width shingle.
        starts = sizes_to_offsets(lengths + width)
        sequence = np.zeros(starts[-1] + width, np.int32)
        sequence[concat_ranges(starts[:-1], lengths)] = words.indices.to_numpy() + 1
        window_counts = np.maximum(lengths - width + 1, lengths > 0)
        self._windows = sliding_window_view(sequence, width)[
            concat_ranges(starts[:-1], window_counts)
        ]
        self._numbers = factorize_rows(self._windows)

        # Pack each member with the text index in the high 32 bits and the shingle id in the low 32 bits.
        members = np.sort(sizes_to_segment_ids(window_counts) << 32 | self._numbers)
        self._members = members[group_offsets(members)[:-1]]
        self.sizes = np.bincount(self._members >> 32, minlength=len(texts))
        self._offsets = sizes_to_offsets(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hashes of each set's shingles, concatenated in text order."""
        word_bytes = self._vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, [b"", *word_bytes]), np.uint64)
        weights = splitmix64(np.arange(1, self._windows.shape[1] + 1)) | 1
        shingle_hashes = np.empty(len(self._numbers), np.uint64)
        shingle_hashes[self._numbers] = splitmix64(word_hashes[self._windows] @ weights)
        return shingle_hashes[self._members & 0xFFFFFFFF]

    def minhashes(self, num_perm: int) -> np.ndarray:
        """Compute each text's MinHash values under ``num_perm`` fixed permutations."""
        hashes = (self.hashes() >> 32).astype(np.uint32)
        multipliers, xor_masks = (
            (splitmix64(np.arange(1, 2 * num_perm + 1)) >> 32)
            .astype(np.uint32)
            .reshape(-1, 2)
            .T
        )
        min_hashes = np.zeros((num_perm, len(self.sizes)), np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        permuted = np.empty_like(hashes)
        starts = self._offsets[non_empty]
        for row, multiplier, xor_mask in zip(
            min_hashes, multipliers | 1, xor_masks, strict=True
        ):
            np.multiply(
                np.bitwise_xor(hashes, xor_mask, out=permuted), multiplier, out=permuted
            )
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return splitmix64(min_hashes.T)

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the text pairs whose exact Jaccard similarity is at least ``threshold``."""
        intersection_sizes = np.zeros(len(left), np.int64)
        for batch in iter_batch_slices(self.sizes[left], _SHINGLE_BATCH_SIZE):
            lhs, rhs = left[batch], right[batch]
            sizes = self.sizes[lhs]
            probes = self._members[
                concat_ranges(self._offsets[lhs], sizes)
            ] + np.repeat((rhs - lhs) << 32, sizes)
            candidates = self._members.take(
                np.searchsorted(self._members, probes), mode="clip"
            )
            intersection_sizes[batch] = segment_sums(candidates == probes, sizes)
        union_sizes = self.sizes[left] + self.sizes[right] - intersection_sizes
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )


@dataclass(frozen=True)
class HammingIndex:
    """An index over signatures of ``chunks * chunk_length`` MinHash values, each truncated to ``bits`` bits.

    If two signatures differ in at most ``radius`` values, then by the pigeonhole principle some chunk differs in
    at most ``errors``. Each chunk is indexed under every combination of that many masked values, so the two are
    guaranteed to share a bucket. A chunk is packed into one integer, with one byte per value.
    """

    chunks: int
    chunk_length: int = 6
    errors: int = 1
    bits: int = 8

    def __post_init__(self):
        if not (0 <= self.errors < self.chunk_length <= 7 and 1 <= self.bits <= 8):
            raise ValueError(
                "A chunk has up to 7 values of up to 8 bits, and more values than errors"
            )

    @classmethod
    def for_similarity(cls, similarity: float, max_miss_rate: float) -> "HammingIndex":
        """Return the most selective index whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
        for chunk_length in range(6, 1, -1):
            for num_chunks in range(1, _MAX_SIGNATURE_LENGTH // chunk_length):
                if (index := cls(num_chunks, chunk_length)).miss_rate(
                    similarity
                ) <= max_miss_rate:
                    return index
        raise ValueError(
            f"No signature finds pairs of similarity {similarity} that reliably"
        )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        p_mismatch = (1 - similarity) * (1 - 0.5**self.bits)
        miss_distances = range(self.radius + 1, self.length + 1)
        return sum(
            comb(self.length, n) * p_mismatch**n * (1 - p_mismatch) ** (self.length - n)
            for n in miss_distances
        )

    def sign(self, shingle_sets: ShingleSets) -> pa.Array:
        values = shingle_sets.minhashes(self.length) >> (64 - self.bits)
        packed = np.zeros((len(values), self.chunks, 8), np.uint8)
        packed[:, :, : self.chunk_length] = values.reshape(
            len(values), self.chunks, self.chunk_length
        )
        return to_list_array(
            packed.view("<i8").ravel(), np.full(len(values), self.chunks)
        )

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Explode each ``node``'s ``signature`` into one row per bucket, with the bucket key in ``group``."""
        masked_positions = combinations(range(self.chunk_length), self.errors)
        masks = array(
            *(
                lit(~sum(0xFF << 8 * i for i in indices)).cast("bigint")
                for indices in masked_positions
            )
        )
        chunks = signatures.select(
            "node", posexplode("signature").alias("position", "chunk")
        )
        probes = chunks.withColumn("mask", explode(masks))
        return probes.selectExpr(
            "xxhash64(position, mask, chunk & mask) AS group", "node"
        )

    def values(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into a matrix with one MinHash value per column."""
        packed = (
            signatures.flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(len(signatures), self.chunks, 8)
        )
        return packed[:, :, : self.chunk_length].reshape(len(signatures), self.length)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left != right).sum(axis=1, dtype=np.int16)
