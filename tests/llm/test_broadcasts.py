"""Check that near-duplicate detection does not broadcast data that grows with the corpus."""

import pytest

from tarmac.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.support import get_static_broadcast_plans, collect_rows


@pytest.fixture
def docs(spark):
    """Return three synthetic documents: two near duplicates and an unrelated one."""
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(1, text), (2, f"{text} more"), (3, "something else")]
    return (
        spark.newSession()
        .createDataFrame(rows, "doc_id bigint, text string")
        .coalesce(1)
    )


def test_buckets_from_small_signature_file_are_not_broadcast(docs, planned_broadcasts):
    broadcast_plans = planned_broadcasts(docs.sparkSession)
    assert sorted(row.doc_id for row in collect_rows(drop_near_duplicates(docs))) == [
        1,
        3,
    ]
    assert not [plan for plan in broadcast_plans if "signature#" in plan]
    assert (
        docs.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None
    )


def test_only_bloom_filters_are_statically_broadcast(docs, planned_broadcasts):
    broadcast_plans = planned_broadcasts(docs.sparkSession)
    components_df = find_near_duplicates(docs).select("doc_id", "component_id")
    assert dict(collect_rows(components_df)) == {1: 1, 2: 1, 3: 3}
    assert broadcast_plans and all(
        "bit_or" in plan
        for plan in broadcast_plans + get_static_broadcast_plans(components_df)
    )
