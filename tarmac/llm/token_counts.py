"""Exact SentencePiece token counts, with very long texts encoded as overlapping chunks across tasks.

BPE merges only produce pieces in the vocabulary. If no piece contains a given pair of adjacent characters, no merge
can cross between them, so the tokens on either side are independent. We call this a stable boundary.
A chunk split at arbitrary characters may be tokenised incorrectly near its edges, but is exact between stable
boundaries. Adjacent chunks are spliced at the first stable boundary in their overlap, which is widened if it has none.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    lit,
    raise_error,
    sequence,
    sha2,
    unhex,
    when,
)
from sentencepiece import SentencePieceProcessor

from tarmac.llm.arrays import (
    SliceCache,
    flatten_bytes,
    sizes_to_offsets,
    apply_text_udf,
)
from tarmac.llm.corpus import releasing_shuffles, sanitize_text, unique_column_name
from tarmac.operators.joins import lookup, union_by_name
from tarmac.sources.scratch import materialize_counted

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 64

_OVERLAP_GROWTH_FACTOR = 8
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_CHUNKS_SCHEMA = "digest binary, start bigint, text string, reaches_end boolean"
_SPLICES_SCHEMA = (
    "digest binary, start bigint, enters bigint, leaves bigint, n_tokens bigint"
)


@releasing_shuffles
def count_tokens(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of the full ``text``, excluding BOS and EOS tokens.

    ``model_path`` is a file on the submitting machine containing a BPE model with byte fallback and no text
    normalisation. Null or empty text has zero tokens, duplicate rows get the same count, and empty input gives empty
    output. Other columns are preserved, but an existing ``n_tokens`` column is overwritten.

    Texts that fit in one chunk are counted without a shuffle. Chunks of longer texts are shuffled once per text.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    encoder = PieceEncoder(Path(model_path).read_bytes())
    is_long = F.length(sanitize_text()) > chunk_chars
    digest = unhex(sha2(sanitize_text(), 256))
    long_texts = docs.where(is_long).select(
        digest.alias("digest"), sanitize_text().alias("text")
    )
    totals = _sum_chunk_counts(
        _count_chunk_tokens(long_texts, encoder, chunk_chars, overlap_chars)
    )

    digest_col = unique_column_name(docs, "digest")
    total_col = unique_column_name(docs, "total")
    long_docs = lookup(
        docs.where(is_long).withColumn(digest_col, digest),
        totals.toDF(digest_col, total_col),
        digest_col,
    )
    token_count = apply_text_udf(
        lambda texts: pa.array(encoder.encode(texts)[1]), "bigint", sanitize_text()
    )
    short_docs = docs.where(~is_long).withColumn("n_tokens", token_count)
    return short_docs.union(
        long_docs.withColumn("n_tokens", col(total_col)).drop(digest_col, total_col)
    )


def _count_chunk_tokens(
    texts: DataFrame, encoder: "PieceEncoder", size: int, overlap: int
) -> DataFrame:
    """Count each chunk's tokens between its start and end splice points, ``enters`` and ``leaves``."""

    def splice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = [
                _find_splice_points(encoder, size, **chunk)
                for chunk in batch.drop_columns("digest").to_pylist()
            ]
            splice_columns = [
                pa.array(column, pa.int64()) for column in zip(*rows, strict=True)
            ]
            yield pa.record_batch(
                batch.columns[:2] + splice_columns,
                ["digest", "start", "enters", "leaves", "n_tokens"],
            )

    completed = []
    pending = texts.withColumn(
        "starts", sequence(lit(0), F.length("text") - 1, lit(size))
    )
    while True:
        chunks = _split_into_chunks(pending, size + overlap).dropDuplicates(
            ["digest", "start"]
        )
        spliced, num_failed = materialize_counted(
            chunks.mapInArrow(splice_chunks, _SPLICES_SCHEMA), "n_tokens IS NULL"
        )
        completed.append(spliced.where("n_tokens > 0"))
        if not num_failed:
            return union_by_name(completed)
        retries = (
            spliced.where("n_tokens IS NULL")
            .groupBy("digest")
            .agg(collect_list("start").alias("starts"))
        )
        pending = lookup(texts, retries, "digest", "inner")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(texts: DataFrame, length: int) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            text, starts = row["text"], row["starts"]
            yield pa.record_batch(
                {
                    "digest": [row["digest"]] * len(starts),
                    "start": starts,
                    "text": [text[start : start + length] for start in starts],
                    "reaches_end": [start + length >= len(text) for start in starts],
                }
            )

    return texts.mapInArrow(split_texts, _CHUNKS_SCHEMA)


def _find_splice_points(
    encoder: "PieceEncoder", size: int, start: int, text: str, reaches_end: bool
) -> tuple[int | None, ...]:
    """Return a chunk's two splice offsets and the token count between them. All are None if the overlap is too short.

    A chunk with no stable boundary before its overlap counts zero tokens, as an earlier chunk is widened to cover it.
    """
    boundaries, tokens_before = encoder.stable_boundaries(text, start == 0, reaches_end)
    num_before_overlap = np.searchsorted(boundaries, size, "right")
    if not num_before_overlap:
        return None, None, 0
    if num_before_overlap == len(boundaries) and not reaches_end:
        return None, None, None
    end_index = min(num_before_overlap, len(boundaries) - 1)
    return (
        start + boundaries[0],
        start + boundaries[end_index],
        tokens_before[end_index] - tokens_before[0],
    )


def _sum_chunk_counts(spliced: DataFrame) -> DataFrame:
    """Sum the chunk token counts per text, validating that each chunk starts where the previous one ends."""
    prev_end = lag("leaves", default=0).over(
        Window.partitionBy("digest").orderBy("start")
    )
    validated_count = when(col("enters") == prev_end, col("n_tokens")).otherwise(
        raise_error("Chunks do not align")
    )
    return (
        spliced.withColumn("n_tokens", validated_count)
        .groupBy("digest")
        .agg(F.sum("n_tokens"))
    )


class PieceEncoder:
    """A SentencePiece wrapper that reports token offsets and caches the encoding of each distinct word."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        pieces = processor.id_to_piece(list(range(len(processor))))
        # Width of each token in characters. For byte-fallback tokens, only the leading UTF-8 byte counts.
        self._widths = np.zeros(len(pieces), np.int32)
        bigrams = set()
        for token_id, piece in enumerate(pieces):
            if processor.is_byte(token_id):
                self._widths[token_id] = int(piece[1:-1], 16) & 0xC0 != 0x80
            elif not (processor.is_control(token_id) or processor.is_unknown(token_id)):
                self._widths[token_id] = len(piece)
                bigrams.update(
                    piece[i : i + 2].replace(_SPACE_MARK, " ")
                    for i in range(len(piece) - 1)
                )
        self._joined = np.array(
            sorted(ord(left) << 32 | ord(right) for left, right in bigrams)
        )

        probe = " a  \N{LATIN SMALL LIGATURE FI}\t"
        if (
            processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
            or not processor.is_byte(processor.piece_to_id("<0x00>"))
            or any(left != " " and right == " " for left, right in bigrams)
        ):
            raise ValueError(
                "The model must leave text unnormalised, fall back to bytes and keep words apart"
            )

        # SentencePiece prepends a space to its input, so strip each word's leading space before encoding.
        space_ids = [processor.piece_to_id(_SPACE_MARK)]
        self._cache = SliceCache(
            lambda words: [
                np.array(ids or space_ids, np.int32).tobytes()
                for ids in processor.encode(
                    [word[1:].decode() for word in words], num_threads=1
                )
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = flatten_bytes(prefixed)
        is_space = data == ord(" ")
        is_word_start = is_space & ~np.roll(is_space, 1)
        is_word_start[offsets[offsets < len(data)]] = True
        return self._cache(data, np.flatnonzero(is_word_start), offsets)

    def stable_boundaries(
        self, text: str, at_start: bool, at_end: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of a chunk's context-independent token boundaries and the token count before each.

        The chunk's start and end are included only if they are also the start and end of the full text.
        """
        widths = self._widths[self.encode(pa.array([text]))[0]]
        offsets = sizes_to_offsets(widths)[:-1] - 1
        token_indices = np.flatnonzero((widths > 0) & (offsets > 0))
        code_points = np.frombuffer(
            text.replace(_SPACE_MARK, " ").encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        bigrams = (
            code_points[offsets[token_indices] - 1] << 32
            | code_points[offsets[token_indices]]
        )
        token_indices = token_indices[
            self._joined.take(np.searchsorted(self._joined, bigrams), mode="clip")
            != bigrams
        ]
        stable_slice = slice(0 if at_start else 1, None if at_end else -1)
        return (
            np.r_[0, offsets[token_indices], len(text)][stable_slice],
            np.r_[0, token_indices, len(widths)][stable_slice],
        )
