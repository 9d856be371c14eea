"""Run operators on a synthetic document over 10 MB alongside a short one, with a passthrough column to preserve."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tarmac.llm import (
    byte_bpe,
    exact_dedup,
    extraction,
    language_model,
    manifest,
    near_dedup,
    periodic_runs,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    topics,
)
from tarmac.llm.corpus import resolve_tokenizer_path
from tarmac.llm.queries import PIECE_MODEL
from tarmac.session import concurrently
from tests.llm import brute_force
from tests.llm.corpora import generate_text

PERIOD, REPEATS = 50_000, 5


@pytest.fixture(scope="module")
def long_text():
    return " ".join(
        [" ".join(f"{word:-<40}" for word in generate_text(1, PERIOD).split())]
        * REPEATS
    )


def extracted(docs):
    html_expr = "concat('<body><nav><a href=/>Home</a></nav><article><p>', text, '</p></article></body>') AS html"
    pages = docs.selectExpr(
        "doc_id", "doc_id AS page_id", "source AS url", html_expr, "fields"
    )
    model = extraction.fit_page_model(
        extraction.generate_examples(pages), disguise=False
    )
    return extraction.extract_main_text(pages, model)


def test_operators_process_long_text_without_truncation(
    spark, long_text, ranks, library_encoding
):
    words = long_text.split()
    tail = long_text[-60:]
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    pattern = b"|".join(
        re.escape(tail.encode()[i : i + 50]) for i in range(len(tail.encode()) - 49)
    )
    dup_offsets = {
        m.start() + i
        for m in re.finditer(b"(?=%b)" % pattern, long_text.encode())
        for i in range(50)
    }
    columns = {
        "doc_id": [1, 0],
        "source": ["a"] * 2,
        "lang": ["en"] * 2,
        "n_chars": [0, 0],
        "text": [long_text, tail],
    }
    table = pa.table(columns | {"fields": ["mine"] * 2})
    assert len(long_text) > 10**7

    def make_query(operator, *exprs: str):
        docs = spark.newSession().createDataFrame(table)
        return lambda: tuple(
            operator(docs).where("doc_id = 1").selectExpr(*exprs).first()
        )

    expected_by_query = {
        make_query(
            periodic_runs.collapse_periodic_runs,
            "runs.period",
            "length(collapsed)",
            "fields",
        ): (
            [PERIOD],
            len(long_text) // REPEATS,
            "mine",
        ),
        make_query(lambda docs: manifest.build_manifest(docs).leaves, "leaf"): (
            brute_force.leaf_digest(1, "a", "en", 0, long_text),
        ),
        make_query(extracted, "sha2(text, 256)", "fields"): (
            brute_force.sha256(long_text),
            "mine",
        ),
        make_query(
            lambda docs: token_counts.count_tokens(docs, model_path), "n_tokens"
        ): (len(SentencePieceProcessor(model_path).encode(long_text)),),
        make_query(near_dedup.find_near_duplicates, "n_shingles"): (
            len({tuple(words[i : i + 5]) for i in range(len(words) - 4)}),
        ),
        make_query(quality.text_statistics, "n_words", "n_repeat_words", "fields"): (
            len(words),
            len(words),
            "mine",
        ),
        make_query(
            lambda docs: language_model.score_documents(docs, lit(False)), "n_known"
        ): (len(words) + 1,),
        make_query(substring_dedup.remove_repeated_passages, "n_removed", "fields"): (
            len(dup_offsets),
            "mine",
        ),
        make_query(exact_dedup.find_exact_duplicates, "text_sha256"): (
            brute_force.sha256(long_text),
        ),
        make_query(topics.with_topics, "n_tokens", "fields"): (
            PERIOD * REPEATS,
            "mine",
        ),
        make_query(sharding.assign_shards, "n_bytes", "fields"): (
            len(long_text.encode()),
            "mine",
        ),
        make_query(
            lambda docs: byte_bpe.encode_texts(docs, ranks), "size(token_ids)", "fields"
        ): (
            len(library_encoding.encode_ordinary(long_text)),
            "mine",
        ),
    }
    assert concurrently(spark, *expected_by_query) == list(expected_by_query.values())
