"""Check that the Bloom filter has no false negatives, stays bounded in size, reduces shuffle and preserves results."""

import pytest
from pyspark.sql.functions import col, count_if, xxhash64

from tarmac.operators import joins
from tarmac.operators.bloom import FILTER_BYTES, BloomFilter
from tarmac.operators.constraints import get_first_per_new_key
from tarmac.plans.bookings.queries import book_round_trips, resolve_booking_numbers
from tarmac.plans.crews.queries import assign_crews
from tests.support import assert_same_rows, collect_rows, select, count_shuffled_rows


@pytest.mark.parametrize("most_bytes", [FILTER_BYTES, 16_000, 6_000])
def test_has_no_false_negatives_and_expected_false_positive_rate(spark, most_bytes):
    bloom = BloomFilter.sized_for(20_000, most_bytes)
    fingerprint = xxhash64("id")
    filtered_df = bloom.screen(
        spark.range(420_000), fingerprint, bloom.build(spark.range(20_000), fingerprint)
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") < 20_000), count_if(col("id") >= 20_000)
    ).first()
    assert 64 * bloom.blocks <= most_bytes and true_positives == 20_000
    assert false_positives / 400_000 == pytest.approx(
        bloom.error_rate(20_000), rel=0.15, abs=0.001
    )


def test_size_is_capped_and_saturated_filter_is_skipped(spark):
    assert 64 * BloomFilter.sized_for(10**12).blocks == FILTER_BYTES
    assert BloomFilter.sized_for(10**8).error_rate(10**8) < 0.1
    df = spark.range(8)
    assert joins.prefilter_by_batch(df, df, 10**10, ["id"]) is df


def test_prefilter_reduces_shuffle_in_uniqueness_check(spread_spark):
    spread_spark.conf.set("spark.sql.adaptive.enabled", "false")
    stored_df = spread_spark.range(500_000)
    batch_df = spread_spark.range(495_000, 505_000).selectExpr("id", "id AS row_id")
    baseline_df = get_first_per_new_key(batch_df, stored_df, ["id"], "row_id")
    prefiltered_df = get_first_per_new_key(
        batch_df,
        joins.bloom_filter_by_batch(stored_df, batch_df, 10_000, ["id"]),
        ["id"],
        "row_id",
    )
    assert sorted(baseline_df.collect()) == sorted(prefiltered_df.collect())
    assert (
        count_shuffled_rows(baseline_df) == 510_000
        and count_shuffled_rows(prefiltered_df) < 20_000
    )


@pytest.mark.parametrize(
    "job", [book_round_trips, assign_crews, resolve_booking_numbers]
)
def test_large_batch_results_match_reference_sql(spark, folders, job, monkeypatch):
    monkeypatch.setattr(joins, "MOST_FINGERPRINTS", 0)
    assert_same_rows(
        collect_rows(job(spark, folders["messy"])),
        select(folders["messy"], f"FROM {job.__name__}"),
    )


@pytest.mark.parametrize("batch_rows", [100, joins.MOST_FINGERPRINTS + 1])
def test_anti_join_avoids_shuffling_unmatched_rows(spread_spark, batch_rows):
    spread_spark.conf.set("spark.sql.adaptive.enabled", "false")
    stored_df = spread_spark.range(10_000).selectExpr(
        "id AS place", "nullif(id DIV 2, 0) AS key"
    )
    batch_df = spread_spark.range(100).selectExpr("nullif(id % 50, 0) AS key")
    unmatched_df = joins.anti_join_batch(stored_df, batch_df, batch_rows, "key")
    assert sorted(unmatched_df.collect()) == [
        (0, None),
        (1, None),
        *((index, index // 2) for index in range(100, 10_000)),
    ]
    assert count_shuffled_rows(unmatched_df) < 1000
