"""Tests for byte-level BPE and token counts, checked against the reference tokenizer libraries."""

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tarmac.llm.arrays import SliceCache, to_binary_array, flatten_bytes
from tarmac.llm.byte_bpe import (
    PairMerger,
    decode_tokens,
    encode_texts,
    slice_tokens_by_bytes,
)
from tarmac.llm.corpus import resolve_tokenizer_path
from tarmac.llm.pretokenizer import Pretokenizer
from tarmac.llm.queries import PIECE_MODEL, count_document_tokens, encode_and_decode
from tarmac.llm.token_counts import PieceEncoder, count_tokens
from tests.llm.brute_force import SPLIT_PATTERN, sha256
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, collect_rows

many_examples = settings(max_examples=400, deadline=None, derandomize=True)

EDGE_CASE_FRAGMENTS = [
    *"''''   \n\tstmdrvelLa1½.=é中😀▁\x00\x1c\x85\xa0",
    "<s>",
    "the",
    "=" * 20,
    " " * 20,
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@pytest.fixture(scope="module")
def merger(ranks):
    return PairMerger(ranks)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(library):
    return PieceEncoder(library.serialized_model_proto())


@many_examples
@given(batch=edge_case_texts)
def test_pretokenizer_matches_regex_and_merges_match_library(
    pretokenizer, merger, library_encoding, batch
):
    data, offsets = flatten_bytes(pa.array(batch, pa.string()))
    starts = pretokenizer.piece_starts(data, offsets)
    expected_pieces = [
        piece.encode() for text in batch for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    assert (
        to_binary_array(data, np.append(starts, len(data))).to_pylist()
        == expected_pieces
    )

    ids, counts = SliceCache(merger.merge)(data, starts, offsets)
    expected_ids = [library_encoding.encode_ordinary(text) for text in batch]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected_ids, []),
        list(map(len, expected_ids)),
    )


@many_examples
@given(batch=edge_case_texts, size=st.integers(1, 30))
def test_chunked_pretokenization_matches_full_text(pretokenizer, batch, size):
    pieces_by_text = [[] for _ in batch]
    for data, starts, offsets in pretokenizer.stretches(
        *flatten_bytes(pa.array(batch, pa.string())), size
    ):
        pieces = to_binary_array(data, np.append(starts, len(data))).to_pylist()
        for text_index, piece in zip(
            np.searchsorted(offsets, starts, "right") - 1, pieces, strict=True
        ):
            pieces_by_text[text_index].append(piece.decode())
    assert pieces_by_text == [regex.findall(SPLIT_PATTERN, text) for text in batch]


def test_multi_chunk_encoding_matches_library(spark, ranks, library_encoding):
    batch = [generate_text(1, 500), "", "a" * 900, "we'll 中文，  \n" * 80]
    docs_df = spark.createDataFrame(
        [(text,) for text in batch], "text string"
    ).coalesce(1)
    encoded = collect_rows(encode_texts(docs_df, ranks, stretch_bytes=64))
    assert [row.token_ids for row in encoded] == list(
        map(library_encoding.encode_ordinary, batch)
    )


def test_encoding_matches_library_and_round_trips(
    spark, corpus, texts, library_encoding
):
    encoded = [
        (doc_id, text or "", library_encoding.encode_ordinary(text or ""))
        for doc_id, text in texts
    ]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(collect_rows(encode_and_decode(spark, corpus)), expected)


def test_decodes_byte_range_and_returns_null_for_unknown_ids(spark, ranks):
    encoded_df = encode_texts(spark.sql("SELECT 'Où is the café now' AS text"), ranks)
    assert (
        decode_tokens(encoded_df, ranks, slice_tokens_by_bytes(lit(6), lit(16)))
        .first()
        .decoded
        == " the café".encode()
    )
    ids_df = spark.createDataFrame(
        [(ids,) for ids in ([64], [], [64, -1], [99_999], [None], None)],
        "ids array<int>",
    )
    assert [
        row.decoded for row in collect_rows(decode_tokens(ids_df, ranks, "ids"))
    ] == [b"a", b"", None, None, None, None]


@many_examples
@given(batch=edge_case_texts, start=st.integers(0, 20))
def test_stable_boundaries_in_chunk_match_full_text(encoder, library, batch, start):
    assert encoder.encode(pa.array(batch, pa.string()))[0].tolist() == sum(
        map(library.encode, batch), []
    )
    if chunk := (text := "".join(batch))[start : start + 30]:
        full_text_counts = dict(
            zip(*encoder.stable_boundaries(text, True, True), strict=True)
        )
        offsets, token_counts = encoder.stable_boundaries(chunk, False, False)
        assert (
            len(
                {
                    full_text_counts[start + offset] - count
                    for offset, count in zip(offsets, token_counts, strict=True)
                }
            )
            <= 1
        )


def test_token_counts_match_library(spark, corpus, texts, library):
    counts = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in texts
    ]
    assert_same_rows(
        collect_rows(count_document_tokens(spark, corpus)),
        [(*row, row[2] > 4096) for row in counts],
    )


def test_chunk_overlap_expands_when_no_stable_boundary_is_found(spark, library):
    batch = [
        generate_text(1, 200),
        "a" * 900,
        f"x{' ' * 300}y{'=' * 333} {'😀中' * 70}",
        "b" * 64,
        "c " * 32,
        "a" * 900,
    ]
    docs_df = spark.createDataFrame(
        [(text,) for text in batch], "text string"
    ).coalesce(2)
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(PIECE_MODEL), chunk_chars=32, overlap_chars=2
    )
    assert_same_rows(
        collect_rows(counts_df), [(text, len(library.encode(text))) for text in batch]
    )
