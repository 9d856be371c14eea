"""Tests for document sharding, checked against a reference that splits one bucket at a time."""

from collections import Counter

import pytest

from tarmac.llm.__main__ import main
from tarmac.llm.queries import shard_documents
from tarmac.llm.sharding import HASH_BITS, assign_shards, read_shards, write_shards
from tests.support import assert_same_rows, collect_rows


def test_writes_each_document_once_within_shard_size_limit(
    spark, corpus, texts, tmp_path
):
    shards_dir = tmp_path / "shards"
    rows = collect_rows(
        shard_documents(spark, corpus, str(shards_dir), shard_bytes=100_000)
    )
    assert_same_rows(
        [(row.doc_id, row.n_bytes) for row in rows],
        [(i, len((t or "").encode())) for i, t in texts],
    )
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.n_bytes
    assert max(shard_sizes.values(), default=0) <= 100_000
    assert sorted(file.parent.name for file in shards_dir.rglob("*.parquet")) == sorted(
        f"shard={name}" for name in shard_sizes
    )
    if texts:
        assert_same_rows(
            collect_rows(read_shards(spark, str(shards_dir)).select("doc_id", "text")),
            texts,
        )
    with pytest.raises(FileExistsError):
        shard_documents(spark, corpus, str(shards_dir))


def test_splits_only_oversized_buckets(spread_spark):
    text_expr = "repeat('x', IF(id % 8 = 0, 600 + id * 2, id % 9)) AS text"
    docs_df = spread_spark.range(400).selectExpr("id AS doc_id", text_expr)
    bits_expr = f"left(lpad(bin(xxhash64(doc_id)), 64, '0'), {HASH_BITS}) AS bits"
    rows = collect_rows(assign_shards(docs_df.selectExpr("*", bits_expr), 1000))

    def split_bucket(bucket, prefix):
        if len(bucket) <= 1 or sum(len(row.text) for row in bucket) <= 1000:
            return [(row.doc_id, f"h{prefix}", len(prefix)) for row in bucket]
        return [
            row
            for bit in "01"
            for row in split_bucket(
                [r for r in bucket if r.bits.startswith(prefix + bit)], prefix + bit
            )
        ]

    assert_same_rows(
        [(row.doc_id, row.shard, row.local_depth) for row in rows],
        split_bucket(rows, ""),
    )


def test_duplicate_ids_use_overflow_shards_within_size_limit(spark):
    docs_df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "repeat('x', 10) AS text"
    )
    rows = collect_rows(assign_shards(docs_df, 250))
    assert len(rows) == 300 and max(Counter(row.shard for row in rows).values()) == 25
    assert {row.shard.partition("-")[2] for row in rows if row.doc_id is None} == {
        "1",
        "2",
        "3",
        "4",
    }


def test_write_task_count_scales_with_data_size(spark, task_counts, tmp_path):
    docs_df = spark.range(300).selectExpr("id AS doc_id", "repeat('x', 400) AS text")
    rows = collect_rows(write_shards(docs_df, str(tmp_path / "shards"), 10_000))
    assert task_counts == [12] and sorted(row.doc_id for row in rows) == list(
        range(300)
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == len({row.shard for row in rows})


def test_cli_forwards_sharding_options(spark, odd_corpus, tmp_path):
    path_args = [
        "--shards-dir",
        str(tmp_path / "shards"),
        "--output",
        str(tmp_path / "report"),
    ]
    main(["shard_documents", odd_corpus, "--shard-bytes", "150000", *path_args])
    reported_shards = {
        f"shard={row.shard}"
        for row in collect_rows(spark.read.parquet(str(tmp_path / "report")))
    }
    assert len(reported_shards) > 1 and reported_shards == {
        folder.name for folder in (tmp_path / "shards").glob("shard=*")
    }
