"""Byte-level BPE encoding and decoding using a rank file, in a single pass with no shuffle."""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from tarmac.llm.arrays import (
    SliceCache,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    sizes_to_offsets,
    apply_text_udf,
    to_struct_array,
)
from tarmac.llm.corpus import sanitize_text, with_struct_fields
from tarmac.llm.pretokenizer import Pretokenizer

# Pieces up to this size use the vectorized merge. Longer pieces would stall the batch, so they use a heap instead.
_SHORT_BYTES = 32

# Scan and merge very large texts in chunks of this size to bound the memory used by temporary arrays.
CHUNK_BYTES = 2 << 20

_NO_MERGE = (1 << 31) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the driver. Each line contains a Base64-encoded token and its rank."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], stretch_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and their starting byte offsets as ``token_offsets``.

    There are no special tokens. Null and empty texts have no tokens, rows are encoded independently, and empty input
    produces empty output. Other columns pass through, unless an output column of the same name overwrites them.
    """
    if stretch_bytes < 1:
        raise ValueError("A stretch needs at least one byte")
    pretokenizer = Pretokenizer()
    merger = PairMerger(ranks)
    cache = SliceCache(merger.merge)

    def encode(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        encoded_chunks = [
            cache(*chunk)
            for chunk in pretokenizer.stretches(data, offsets, stretch_bytes)
        ]
        ids = np.concatenate([ids for ids, _ in encoded_chunks])
        counts = sum(counts for _, counts in encoded_chunks)
        starts = sizes_to_offsets(merger.token_bytes[ids])[:-1] - np.repeat(
            offsets[:-1], counts
        )
        return to_struct_array(
            token_ids=to_list_array(ids, counts),
            token_offsets=to_list_array(starts.astype(np.int32), counts),
        )

    return with_struct_fields(
        docs,
        apply_text_udf(
            encode, "token_ids array<int>, token_offsets array<int>", sanitize_text()
        ),
    )


def decode_tokens(
    df: DataFrame, ranks: Mapping[bytes, int], ids: Column | str = "token_ids"
) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null if the list is null or has a null or unknown id.

    An empty list decodes to empty bytes, long lists are not truncated, and empty input produces empty output. Other
    columns pass through, except ``decoded``, which is overwritten.
    """
    token_by_rank = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(
        [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 2)],
        pa.large_binary(),
    )
    unknown_id = len(vocab) - 1

    def decode(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = vocab.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        list_offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        is_invalid = np.array(id_lists.is_null())
        is_invalid[
            np.searchsorted(list_offsets, np.flatnonzero(tokens.is_null()), "right") - 1
        ] = True
        data, offsets = flatten_bytes(tokens)
        return pc.if_else(
            is_invalid,
            None,
            to_binary_array(data, offsets[list_offsets]).cast(pa.binary()),
        )

    return df.withColumn("decoded", arrow_udf(decode, "binary")(ids))


def slice_tokens_by_bytes(start: Column, end: Column) -> Column:
    """Return the ids of an encoded row's tokens that start in the byte range ``[start, end)``, for partial decoding."""
    offsets = col("token_offsets")
    start_index, end_index = (
        F.size(F.filter(offsets, lambda offset: offset < bound))
        for bound in (start, end)
    )
    return F.slice(
        "token_ids", start_index + 1, greatest(end_index - start_index, lit(0))
    )


class PairMerger:
    """Repeatedly merges the adjacent pair in a piece that forms the lowest-ranked token. Ties go to the leftmost."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*pairs, (_NO_MERGE << 32, _NO_MERGE)]
        ).T.copy()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's token ids as packed 32-bit integers. A piece in the vocabulary maps to a single token."""
        short_pieces = [
            piece
            for piece in pieces
            if len(piece) <= _SHORT_BYTES and piece not in self._ranks
        ]
        merged = (
            dict(zip(short_pieces, self._merge_together(short_pieces), strict=True))
            if short_pieces
            else {}
        )
        return [
            merged.get(piece) or np.array(self._merge_alone(piece), np.int32).tobytes()
            for piece in pieces
        ]

    def _rank_after(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pair_keys = tokens[positions] << 32 | tokens.take(positions + 1, mode="clip")
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_MERGE
        )

    def _merge_together(self, pieces: list[bytes]) -> np.ndarray:
        sizes = np.fromiter(map(len, pieces), np.int64)
        tokens = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self._rank_after(tokens, np.arange(len(tokens)))
        while True:
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < _NO_MERGE
            if not can_merge.any():
                return to_binary_array(tokens.astype(np.int32), offsets).to_numpy(
                    zero_copy_only=False
                )
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            tokens[positions] = ranks[positions]
            tokens = np.delete(tokens, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            sizes = sizes - can_merge
            positions -= np.arange(len(positions))
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._rank_after(tokens, changed)

    def _merge_alone(self, piece: bytes) -> list[int]:
        ranks, size = self._ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        # Tokens form a linked list indexed by start offset. An end of 0 marks a token merged into its predecessor.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (ranks[piece[i : i + 2]], i, i + 2)
            for i in range(size - 1)
            if piece[i : i + 2] in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            for low, high in ((prev_starts[start], end), (start, ends[end])):
                if 0 <= low < high and piece[low:high] in ranks:
                    heapq.heappush(heap, (ranks[piece[low:high]], low, high))
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
