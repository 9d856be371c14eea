"""Check manifests against a reference Merkle tree built level by level in memory."""

from random import Random

import pytest
from pyspark.sql.functions import col

from tarmac.llm.manifest import (
    build_manifest,
    compute_root_from_proof,
    verify_documents,
    with_proofs,
)
from tarmac.llm.queries import verify_manifest, write_manifest
from tests.llm import brute_force
from tests.llm.corpora import read_rows
from tests.support import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def proofs_by_rank(proof_rows) -> list[tuple]:
    assert all(row.folded == row.root for row in proof_rows)
    ranked = sorted(proof_rows, key=lambda row: row.rank)
    return [(row.doc_id, row.leaf, row.subroot, row.root, row.proof) for row in ranked]


def folded(proofs_df) -> list:
    return collect_rows(
        proofs_df.withColumn(
            "folded", compute_root_from_proof(col("leaf"), col("proof"))
        )
    )


def test_written_manifest_has_all_proofs_and_verifies_corpus(spark, corpus, tmp_path):
    docs = read_rows(corpus, "documents", "doc_id", "source", "lang", "n_chars", "text")
    manifest_dir = str(tmp_path / "manifest")
    assert proofs_by_rank(
        folded(write_manifest(spark, corpus, manifest_dir))
    ) == brute_force.merkle_manifest(docs)
    assert [
        row.verified
        for row in collect_rows(verify_manifest(spark, corpus, manifest_dir))
    ] == [True] * len(docs)


@pytest.mark.parametrize("sizes", [[1], [10], [1, 27, 3, 1, 28, 2, 9, 1, 4, 1]])
def test_proofs_match_reference_across_tree_shapes(spread_spark, sizes):
    languages = [None, "", "Z", "a", "aa", "b", "é", "中", "￿", "😀"]
    doc_languages = [
        language for language, size in zip(languages, sizes) for _ in range(size)
    ]
    ids = Random(0).sample(range(-50, 150), len(doc_languages))
    docs = [
        (doc_id, "web", language, 1, "x")
        for doc_id, language in zip(ids, doc_languages, strict=True)
    ]
    manifest = build_manifest(
        spread_spark.createDataFrame(docs, DOCUMENTS_SCHEMA).coalesce(2), arity=3
    )
    assert proofs_by_rank(
        folded(with_proofs(manifest.leaves, manifest.nodes))
    ) == brute_force.merkle_manifest(docs, 3)


def test_verification_fails_only_for_modified_or_unknown_rows(spark):
    docs = [(doc_id, "ab", "c", 2, "") for doc_id in range(9)] + [
        (8, "ab", "c", 2, "twin")
    ]
    modified = [
        (0, "a", "bc", 2, ""),
        (1, "ab", "c", 3, ""),
        (2, "ab", "c", 2, None),
        (8, "ab", "c", 2, "Twin"),
    ]
    manifest = build_manifest(spark.createDataFrame(docs, DOCUMENTS_SCHEMA).coalesce(1))
    current_df = spark.createDataFrame(
        [*modified, (99, "ab", "c", 2, ""), *docs[3:9]], DOCUMENTS_SCHEMA
    ).coalesce(1)
    rows = collect_rows(verify_documents(current_df, manifest))
    assert sorted(row.doc_id for row in rows if row.verified) == [3, 4, 5, 6, 7, 8]
    assert sorted(row.doc_id for row in rows if not row.verified) == [0, 1, 2, 8, 99]
    assert [row[1:] for row in rows if row.doc_id == 99] == [
        (None, None, None, None, None, False)
    ]


def test_verification_fails_for_missing_documents(spark, tmp_path):
    docs = [(doc_id, "web", "en", 1, "x") for doc_id in (1, 2, 2, 3, None, None)]
    build_manifest(spark.createDataFrame(docs, DOCUMENTS_SCHEMA).coalesce(1)).write(
        f"{tmp_path}/manifest"
    )
    spark.createDataFrame(docs[:2], DOCUMENTS_SCHEMA).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = collect_rows(
        verify_manifest(spark, str(tmp_path)).select("doc_id", "verified", "n_lost")
    )
    assert_same_rows(
        results,
        [(1, True, 0), (2, True, 0), (2, False, 1), (3, False, 1), (None, False, 2)],
    )
