"""Minimizer-based partitioning of suffixes into buckets, and a depth-limited sort of each bucket.

Only the first ``depth`` bytes of a suffix, its window, are compared. A window is bucketed by its minimizer: the lowest
hash among its k-grams. Equal windows therefore share a bucket, and consecutive windows usually do too, so they can be
shuffled as a single text segment. This shuffles about three bytes per suffix instead of ``depth``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tarmac.llm.arrays import (
    factorize_rows,
    sizes_to_segment_ids,
    concat_ranges,
    group_offsets,
    splitmix64,
)

_MINIMIZER_BYTES = 12

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16

# Segment metadata: source document, start byte offset and window count. ``bucket`` is the target bucket, and
# ``lane`` is a secondary hash, shared by equal windows, that splits a bucket into small sub-buckets for sorting.
_POSITION_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("bucket", "i4"),
        ("lane", "u1"),
    ]
)
_LANE_BITS = 7


def find_equal_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes at ``starts`` by their first ``depth`` bytes, using an MSD radix sort.

    Returns the start offsets of all non-unique windows, in suffix order, and the group id of each.
    Each pass sorts every group by as many further bytes as fit in a 64-bit key alongside the group id and the
    index. Suffixes in singleton groups are fully sorted and are dropped after each pass.
    """
    words = _read_64bit_words(data, ">u8")
    group_ids = np.zeros(len(starts), np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(starts):
        index_bits = len(starts).bit_length()
        digit_bytes = min(
            (64 - index_bits - int(group_ids[-1]).bit_length()) // 8,
            depth - sorted_bytes,
        )
        keys = words[sorted_bytes:][starts] >> (64 - 8 * digit_bytes)
        keys |= group_ids << (8 * digit_bytes)
        keys <<= index_bits
        keys |= np.arange(len(starts), dtype=np.uint64)
        keys.sort()
        prefixes = keys >> index_bits
        equals_prev = np.concatenate([[False], prefixes[1:] == prefixes[:-1], [False]])
        tied = np.flatnonzero(equals_prev[1:] | equals_prev[:-1])
        starts = starts[keys[tied].view(np.int64) & ((1 << index_bits) - 1)]
        group_ids = np.cumsum(~equals_prev[tied], dtype=np.uint64)
        sorted_bytes += digit_bytes
    return starts, group_ids


def _read_64bit_words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 64-bit word starting at each byte offset, zero-padded past the end of the data."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def max_run_length(depth: int) -> int:
    """Return the maximum number of windows that can contain the same occurrence of a minimizer."""
    return max(depth - _MINIMIZER_BYTES, 0) + 1


def _compute_minimizers(data: np.ndarray, depth: int) -> np.ndarray:
    kgram_bytes = min(_MINIMIZER_BYTES, depth)
    words = _read_64bit_words(data, "<u8").copy()
    hashes = np.full(len(data) - kgram_bytes + 1, depth, np.uint64)
    for offset in range(0, kgram_bytes, 8):
        hashes ^= words[offset : offset + len(hashes)] & np.uint64(
            (1 << 8 * min(kgram_bytes - offset, 8)) - 1
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    covered = 1
    while step := min(covered, max_run_length(depth) - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def window_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the starts, lengths and hashes of runs of windows that lie within one text and share a minimizer."""
    text_bounds = np.sort(np.concatenate([offsets, offsets - depth + 1]))
    for chunk_start in range(0, len(data) - depth + 1, _CHUNK_SIZE):
        minimizers = _compute_minimizers(
            data[chunk_start : chunk_start + _CHUNK_SIZE + depth - 1], depth
        )
        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_boundary[
            text_bounds[
                slice(
                    *np.searchsorted(
                        text_bounds, [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        starts = run_bounds[:-1] + chunk_start
        within_text = (
            starts + depth <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        yield starts[within_text], np.diff(run_bounds)[within_text], splitmix64(
            minimizers[run_bounds[:-1][within_text]]
        )


def window_hashes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Hash the full window at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(depth):
        hashes = (hashes ^ data[offset:][starts]) * np.uint64(0x9E3779B97F4A7C15)
    return splitmix64(hashes)


@dataclass(frozen=True)
class Segments:
    """Text segments stored as rows of a zero-padded matrix. Each segment represents the windows it contains."""

    places: np.ndarray
    text: np.ndarray
    depth: int

    @classmethod
    def cut(
        cls, data, offsets, doc_ids, variants, runs, depth: int, num_buckets: int
    ) -> "Segments":
        """Build segments from ``window_runs`` output for the given documents, assigning each to a bucket by hash."""
        starts, lengths, hashes = runs
        max_windows = max_run_length(depth)
        segment_counts = -(-lengths // max_windows)
        run_ids = sizes_to_segment_ids(segment_counts)
        run_offsets = concat_ranges(0, segment_counts) * max_windows
        starts = starts[run_ids] + run_offsets
        hashes = hashes[run_ids]
        doc_indices = np.searchsorted(offsets, starts, "right") - 1

        positions = np.empty(len(starts), _POSITION_DTYPE)
        positions["doc"], positions["variant"], positions["start"] = (
            doc_ids[doc_indices],
            variants[doc_indices],
            starts - offsets[doc_indices],
        )
        positions["windows"], positions["lane"] = np.minimum(
            lengths[run_ids] - run_offsets, max_windows
        ), hashes >> (64 - _LANE_BITS)
        positions["bucket"] = hashes % num_buckets
        text_mask = _filled(positions, depth)
        min_start = starts.min()
        width = text_mask.shape[1]
        padded = np.concatenate(
            [data[min_start : starts.max() + width], np.zeros(width, np.uint8)]
        )
        return cls(
            positions,
            sliding_window_view(padded, width)[starts - min_start] * text_mask,
            depth,
        )

    @classmethod
    def join(cls, parts: Sequence["Segments"]) -> "Segments":
        positions = np.frombuffer(
            b"".join(part.places.tobytes() for part in parts), _POSITION_DTYPE
        )
        return cls(
            positions, np.concatenate([part.text for part in parts]), parts[0].depth
        )

    def __len__(self) -> int:
        return len(self.places)

    def take(self, indices: np.ndarray) -> "Segments":
        return Segments(
            self.places.take(indices), self.text.take(indices, axis=0), self.depth
        )

    def pack(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Compress the byte-transposed position metadata and the unpadded text."""
        columns = self.places.view(np.uint8).reshape(len(self), -1).T
        return compressor.compress(columns.tobytes()), compressor.compress(
            self.text[_filled(self.places, self.depth)]
        )

    @classmethod
    def unpack(
        cls,
        positions: bytes,
        text: bytes,
        depth: int,
        decompressor: zstandard.ZstdDecompressor,
    ) -> "Segments":
        columns = np.frombuffer(decompressor.decompress(positions), np.uint8).reshape(
            _POSITION_DTYPE.itemsize, -1
        )
        positions = np.frombuffer(columns.T.tobytes(), _POSITION_DTYPE)
        text_mask = _filled(positions, depth)
        matrix = np.zeros(text_mask.shape, np.uint8)
        matrix[text_mask] = np.frombuffer(decompressor.decompress(text), np.uint8)
        return cls(positions, matrix, depth)

    def copies(self) -> np.ndarray:
        """Return a mask of segments that duplicate one from an earlier document. Only the earliest needs sorting."""
        window_count_bytes = (
            np.ascontiguousarray(self.places["windows"])
            .view(np.uint8)
            .reshape(len(self), -1)
        )
        group_ids = factorize_rows(np.hstack([self.text, window_count_bytes]))
        doc_ids = self.places["doc"].copy()
        min_doc_ids = np.full(len(self), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        return doc_ids > min_doc_ids[group_ids]

    def repeats(self) -> np.ndarray:
        """Return the positions of runs of windows that also occur in an earlier document among these segments."""
        width = self.text.shape[1]
        starts = concat_ranges(np.arange(len(self)) * width, self.places["windows"])
        starts, group_ids = find_equal_suffixes(self.text.ravel(), starts, self.depth)
        doc_ids = self.places["doc"].copy()[starts // width]
        bounds = group_offsets(group_ids)
        starts = np.sort(
            starts[
                doc_ids
                > np.repeat(np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds))
            ]
        )

        bounds = group_offsets(starts - np.arange(len(starts)), starts // width)
        rows, offsets = np.divmod(starts[bounds[:-1]], width)
        duplicates = self.places.take(rows)
        duplicates["start"] += offsets
        duplicates["windows"] = np.diff(bounds)
        return duplicates


def _filled(positions: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the matrix cells that contain text rather than padding."""
    return (
        np.arange(depth + max_run_length(depth) - 1, dtype=np.int32)
        < (positions["windows"] + depth - 1)[:, None]
    )
