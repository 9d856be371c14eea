"""Test exact, near and substring deduplication against brute force, including code paths for skewed data."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tarmac.llm import exact_dedup, near_dedup
from tarmac.llm.corpus import select_kept_rows, row_key
from tarmac.llm.minhash import HammingIndex
from tarmac.llm.near_dedup import find_near_duplicates
from tarmac.llm.queries import exact_duplicates, near_duplicates, repeated_passages
from tarmac.llm.substring_dedup import FAN_OUT, remove_repeated_passages
from tarmac.llm.suffixes import find_equal_suffixes
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, generate_text, run_reference_sql
from tests.support import assert_same_rows, collect_rows, count_shuffled_rows


def table(spark, docs):
    return spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(3)


def test_exact_duplicates(spark, corpus, texts):
    rows = collect_rows(exact_duplicates(spark, corpus))
    assert_same_rows(rows, brute_force.exact_duplicates(texts))
    assert_same_rows(rows, run_reference_sql(corpus, "exact_duplicates"))


def test_rank_based_identities_are_correct_despite_hash_collisions(spark, monkeypatch):
    original_address = exact_dedup._address
    monkeypatch.setattr(
        exact_dedup,
        "_address",
        lambda block, seed: original_address(block if seed else F.length(block), seed),
    )
    docs = list(enumerate(["aa", "ab", "b", "aaaa", "aaab", "aab", "abaa", "aaab"]))
    rows = sorted(
        collect_rows(
            exact_dedup.find_exact_duplicates(table(spark, docs), block_chars=2)
        )
    )
    assert [row.keep_id for row in rows] == [0, 1, 2, 3, 4, 5, 6, 4]
    assert [divmod(row.identity, 32) for row in rows[:7]] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


def test_near_duplicates(spark, corpus, texts):
    rows = collect_rows(near_duplicates(spark, corpus))
    assert_same_rows(rows, brute_force.near_duplicates(texts, 85))
    assert_same_rows(rows, run_reference_sql(corpus, "near_duplicates"))


def test_finds_all_near_duplicates_in_multi_tile_groups(spread_spark):
    base_text = generate_text(1, 200)
    words = [f"w{i}" for i in range(300)]
    variants = [apply_random_edits(base_text, seed, seed % 7) for seed in range(70)]
    overlapping_texts = [
        " ".join(words[start : start + 104]) for start in range(0, 180, 8)
    ]
    threshold_texts = [
        " ".join(f"v{i}" for i in range(length)) for length in (104, 89, 76)
    ]
    docs = list(
        enumerate(Random(0).sample(variants + overlapping_texts + threshold_texts, 96))
    )
    components_df = find_near_duplicates(
        table(spread_spark, docs), 0.85, block_bytes=16_000
    )
    assert_same_rows(
        [row[:4] for row in collect_rows(components_df)],
        brute_force.near_duplicates(docs, 85),
    )


@pytest.mark.parametrize("index", [HammingIndex(3, 6, 1), HammingIndex(2, 7, 2)])
def test_signatures_within_hamming_radius_share_a_bucket(spark, index):
    values = np.zeros((60, index.chunks, 8), np.uint8)
    values[:, :, : index.chunk_length] = (
        np.random.default_rng(0).random((60, index.chunks, index.chunk_length)) < 0.2
    )
    signatures = list(enumerate(values.view("<i8").reshape(60, -1).tolist()))
    buckets = [set() for _ in values]
    for bucket, node in collect_rows(
        index.buckets(
            spark.createDataFrame(signatures, "node int, signature array<bigint>")
        )
    ):
        buckets[node].add(bucket)
    close_pairs = [
        (a, b)
        for a, b in combinations(range(60), 2)
        if (values[a] != values[b]).sum() <= index.radius
    ]
    assert len(close_pairs) > 100 and all(
        buckets[a] & buckets[b] for a, b in close_pairs
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"a" * 20]), min_size=1).map(
        b"".join
    ),
    st.integers(1, 30),
)
def test_radix_sort_orders_and_groups_repeated_windows(data, depth):
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    starts, groups = find_equal_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    repeated = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[start] for start in starts] == repeated
    assert (
        len(set(zip(groups, repeated, strict=True)))
        == len(set(groups))
        == len(set(repeated))
    )


def test_repeated_passages(spark, corpus, texts):
    rows = collect_rows(repeated_passages(spark, corpus))
    assert_same_rows(rows, brute_force.repeated_passages(texts))
    assert_same_rows(rows, run_reference_sql(corpus, "repeated_passages"))


@pytest.mark.parametrize(
    ("depth", "fan_out"), [(7, FAN_OUT), (50, FAN_OUT), (50, 16), (7, 5)]
)
def test_skewed_buckets_and_extra_passes_do_not_change_results(
    spread_spark, depth, fan_out
):
    docs = [
        (
            seed * 37 % 400,
            f"{generate_text(seed, 6)} {generate_text(0, 12)} {generate_text(-seed - 1000, 3)}",
        )
        for seed in range(400)
    ]
    cleaned = collect_rows(
        remove_repeated_passages(
            table(spread_spark, docs), depth, bucket_suffixes=500, fan_out=fan_out
        )
    )
    actual = [
        (r.doc_id, *r[2:4], len(r.removed_spans), brute_force.sha256(r.kept_bytes))
        for r in cleaned
    ]
    assert_same_rows(actual, brute_force.repeated_passages(docs, depth))


def test_sort_task_count_scales_with_input_size(spread_spark, task_counts):
    docs = [
        (
            seed,
            f"{generate_text(seed % 7, 10)} {generate_text(seed, 200)}".encode().hex()[
                :800
            ],
        )
        for seed in range(50)
    ]
    cleaned = collect_rows(remove_repeated_passages(table(spread_spark, docs)))
    actual = [
        (r.doc_id, *r[2:4], len(r.removed_spans), brute_force.sha256(r.kept_bytes))
        for r in cleaned
    ]
    assert_same_rows(actual, brute_force.repeated_passages(docs))
    assert task_counts == [8]


def test_prunes_same_template_candidates_without_missing_duplicates(spark, monkeypatch):
    def make_page(doc_id: int, n_unique_words: int) -> tuple:
        return doc_id, " ".join(
            [
                generate_text(0, 204),
                *(f"own{doc_id}-{i}" for i in range(n_unique_words)),
            ]
        )

    def link_spy(members, *args, link=near_dedup.link_within_groups):
        family_counts.append(members.select("family").distinct().count())
        return link(members, *args)

    texts = [make_page(doc_id, 32) for doc_id in range(300)] + [
        make_page(300, 25),
        make_page(301, 25),
        make_page(302, 26),
    ]
    family_counts = []
    monkeypatch.setattr(near_dedup, "link_within_groups", link_spy)
    rows = collect_rows(
        find_near_duplicates(
            spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(2)
        )
    )
    assert_same_rows([row[:4] for row in rows], brute_force.near_duplicates(texts, 80))
    assert [row.doc_id for row in rows if not row.kept] == [301] and max(
        family_counts
    ) < 10


def test_select_kept_rows_shuffles_only_dropped_rows(spread_spark):
    spread_spark.conf.set("spark.sql.adaptive.enabled", "false")
    docs = spread_spark.range(20_000).selectExpr(
        "id AS doc_id", "'text' AS text", "-id AS row", "1 AS _block"
    )
    filtered_df = select_kept_rows(
        docs,
        docs.select(row_key().alias("row_key"), (col("doc_id") >= 100).alias("kept")),
    )
    assert sorted(filtered_df.collect()) == [
        (doc_id, "text", -doc_id, 1) for doc_id in range(100, 20_000)
    ]
    assert count_shuffled_rows(filtered_df) < 400
