"""Working on many texts at once inside a task, as flat NumPy and Arrow arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are worked on in portions of about this size, which bounds the temporary arrays.
BATCH_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each start and size, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums over consecutive runs of the given sizes, which may be zero."""
    sums = np.zeros(len(sizes), np.result_type(values, np.int64))
    filled = sizes > 0
    sums[filled] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][filled], dtype=sums.dtype
    )
    return sums


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that agree in all keys."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def positions_in_group(*keys: np.ndarray) -> np.ndarray:
    """Each row's place, from 0, in its run of rows that agree in all keys."""
    return concat_ranges(0, np.diff(group_offsets(*keys)))


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices, each no larger than ``limit`` plus its last item."""
    return (
        slice(*ends)
        for ends in pairwise(
            group_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit numbers in which every bit affects every other."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries that are not null, one after the other, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of a flat array between neighbouring offsets, as binaries."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of the given sizes, as lists."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Number the rows of a matrix from 0, so that exactly the equal ones share a number."""
    kind = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        kind, len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix).ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), segment_sums(
        filled, pc.list_value_length(parts).to_numpy()
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, with A to Z in lower case."""
    return split_words(pc.ascii_lower(texts))


def iter_text_batches(
    batches: Iterable[pa.Array], limit: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    for texts in batches:
        for portion in iter_batch_slices(pc.binary_length(texts).to_numpy(), limit):
            yield texts[portion]


def apply_text_udf(
    function: Callable, returns: str, text: Column, limit: int = BATCH_BYTES
) -> Column:
    """Apply a function from an array of texts to an array of results. ``text`` must not be null."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(function, iter_text_batches(batches, limit))

    return arrow_udf(apply, returns)(text)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``key`` anew, so that no group of bounded size is split between two."""
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[0][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


class SliceCache:
    """Turns slices of text into token ids, and encodes each different slice only once while memory lasts.

    ``encode`` takes a list of slices and returns the ids of each as packed 32-bit integers.
    """

    _ENTRY_BYTES = 120

    def __init__(
        self,
        encode: Callable[[list[bytes]], list[bytes]],
        capacity_bytes: int = 64 << 20,
    ):
        self._encode = encode
        self._capacity = capacity_bytes
        self._known: dict[bytes, bytes] = {}
        self._used = 0

    def __call__(
        self, data: np.ndarray, starts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the slices of ``data`` that begin at ``starts``, and how many each text between offsets has."""
        if self._used > self._capacity:
            self._known, self._used = {}, 0
        known = self._known
        slices = to_binary_array(data, np.append(starts, len(data))).dictionary_encode()
        distinct = slices.dictionary.to_numpy(zero_copy_only=False).tolist()
        if missing := [piece for piece in distinct if piece not in known]:
            encoded = self._encode(missing)
            known.update(zip(missing, encoded, strict=True))
            self._used += (
                sum(map(len, missing))
                + sum(map(len, encoded))
                + self._ENTRY_BYTES * len(missing)
            )
        ids, ends = flatten_bytes(
            pa.array(list(map(known.get, distinct)), pa.large_binary()).take(
                slices.indices
            )
        )
        return ids.view(np.int32), np.diff(ends[np.searchsorted(starts, offsets)]) // 4
