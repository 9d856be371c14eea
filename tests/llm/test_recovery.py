"""Check that shuffle-heavy operators return the same rows when tasks are retried."""

from functools import partial
from itertools import takewhile

import pytest

from tarmac.llm.exact_dedup import find_exact_duplicates
from tarmac.llm.manifest import build_manifest, verify_documents
from tarmac.llm.near_dedup import find_near_duplicates
from tarmac.llm.substring_dedup import remove_repeated_passages
from tests.faults import losing_map_outputs
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, generate_text
from tests.support import assert_same_rows, collect_rows


def exact_groups(docs):
    return find_exact_duplicates(docs, block_chars=256).drop("identity", "row_key")


def near_groups(docs):
    return find_near_duplicates(docs).drop("row_key", "first_key")


def passages(docs):
    deduped_df = remove_repeated_passages(docs, bucket_suffixes=500, fan_out=16)
    summary_exprs = (
        "size(removed_spans) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return deduped_df.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def folded_roots(docs):
    docs = docs.selectExpr(
        "*", "'web' AS source", "string(doc_id % 3) AS lang", "0 AS n_chars"
    )
    return verify_documents(docs, build_manifest(docs)).select(
        "doc_id", "leaf", "subroot", "folded_root"
    )


def plain_roots(texts):
    docs = [(doc_id, "web", str(doc_id % 3), 0, text) for doc_id, text in texts]
    return [row[:4] for row in brute_force.merkle_manifest(docs)]


@pytest.mark.alone
@pytest.mark.parametrize(
    ("operator", "definition"),
    [
        (exact_groups, brute_force.exact_duplicates),
        (near_groups, partial(brute_force.near_duplicates, percent=80)),
        (passages, brute_force.repeated_passages),
        (folded_roots, plain_roots),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spread_spark, operator, definition
):
    texts = [
        (
            seed * 37 % 120,
            apply_random_edits(generate_text(seed % 15, 80), seed, seed % 4),
        )
        for seed in range(120)
    ]
    docs = spread_spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(3)
    with losing_map_outputs(spread_spark) as recomputed:
        # Retry until a recomputation occurs: a fast stage can read a shuffle output before it is dropped.
        for _ in takewhile(lambda _: not recomputed, range(20)):
            assert_same_rows(collect_rows(operator(docs)), definition(texts))
    assert recomputed
