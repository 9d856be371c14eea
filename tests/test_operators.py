"""Tests comparing the generic operators with brute-force results on multi-partition data."""

from itertools import combinations, groupby, pairwise
from random import Random
from statistics import median

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tarmac.operators import joins
from tarmac.operators.clustering import cluster_rows
from tarmac.operators.components import connected_components
from tarmac.operators.first_come import (
    GRANTED,
    REFUSED,
    UNDECIDED,
    resolve_sorted_claims,
    find_rejected_claimants,
)
from tarmac.operators.intervals import (
    count_overlaps,
    aggregate_covering_intervals,
    find_free_intervals,
    find_overlapping_pairs,
)
from tarmac.operators.medians import exact_median
from tarmac.operators.numbering import assign_keys, number_rows, number_within
from tests.support import assert_same_rows, collect_rows

few_examples = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

# Use multiples of 128 minutes so that interval endpoints coincide with each other and with time bin boundaries.
intervals = st.lists(
    st.builds(
        lambda key, start, length: (key, 128 * start, 128 * (start + length)),
        st.integers(0, 1),
        st.integers(-10, 20),
        st.integers(1, 20),
    ),
    min_size=30,
    max_size=60,
)


def test_row_numbers_do_not_depend_on_partitioning(spread_spark):
    values = Random(1).sample([*range(-50, 300), *range(2**62, 2**62 + 50)], 300)
    df = spread_spark.createDataFrame(
        [(value,) for value in values], "value bigint"
    ).repartition(7)
    row_numbers = dict(
        collect_rows(number_rows(df, [desc("value")], "number", col("value") != 7))
    )
    expected = {
        value: number
        for number, value in enumerate(sorted({*values} - {7}, reverse=True), 1)
    }
    assert row_numbers == {**expected, 7: None}


def test_row_numbering_is_consistent_for_large_and_small_groups(spread_spark):
    rng = Random(2)
    pairs = [
        (rng.choice("aaaaabbbcdefg"), value) for value in rng.sample(range(1000), 300)
    ]
    df = spread_spark.createDataFrame(pairs, "group string, value int")
    numbered_df = number_within(df, ["group"], ["value"], "number", largest_window=40)
    groups = groupby(sorted(pairs), lambda pair: pair[0])
    assert_same_rows(
        collect_rows(numbered_df),
        [(*pair, n) for _, group in groups for n, pair in enumerate(group, 1)],
    )


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ([], [-6, -7, 99, -5]),
        ([-20], [-6, -7, 99, -5]),
        ([3, 2**40], [2**40 + 1, -7, 99, 2**40 + 2]),
    ],
)
def test_surrogate_keys_start_after_max_stored_or_accepted_key(spark, stored, expected):
    incoming_rows = [
        (1, None, None),
        (2, -7, None),
        (3, 99, "too_long"),
        (4, None, None),
    ]
    incoming_df = spark.createDataFrame(
        incoming_rows, "row_id int, id bigint, reason string"
    )
    existing_df = spark.createDataFrame([(key,) for key in stored], "id bigint")
    assert [
        row.id
        for row in sorted(
            collect_rows(assign_keys(incoming_df, existing_df, "id", ["row_id"]))
        )
    ] == expected


def find_rejections_sequentially(resources_by_claimant):
    allocated, rejected = set(), []
    for claimant, resources in sorted(resources_by_claimant.items()):
        if resources & allocated:
            rejected.append(claimant)
        else:
            allocated |= resources
    return rejected


@pytest.mark.parametrize("shape", ["chain", "random", "one large claimant"])
def test_rejected_claimants_match_sequential_allocation_across_range_partitions(
    spread_spark, shape
):
    rng = Random(3)
    resources_by_claimant = {
        claimant: {claimant, claimant + 1} for claimant in range(600)
    }
    if shape != "chain":
        resources_by_claimant = {
            claimant: {*rng.sample(range(900), 3), rng.choice([0, -claimant])}
            for claimant in resources_by_claimant
        }
    if shape == "one large claimant":
        resources_by_claimant = {claimant: {claimant} for claimant in range(300)} | {
            5: set(range(4, 300)),
            6: set(range(6, 290)),
        }
    expected = [
        (claimant,) for claimant in find_rejections_sequentially(resources_by_claimant)
    ]
    claims = [
        (claimant, resource)
        for claimant, resources in resources_by_claimant.items()
        for resource in resources
    ]
    claims_df = spread_spark.createDataFrame(claims, "claimant bigint, resource bigint")
    assert_same_rows(
        collect_rows(find_rejected_claimants(claims_df, "claimant", ["resource"])),
        expected,
    )


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.sets(st.tuples(st.integers(0, 9), st.integers(0, 7)), min_size=1),
    st.sets(st.integers(1, 25)),
)
def test_claim_statuses_are_correct_or_undecided_for_any_partition_boundaries(
    claims, boundaries
):
    resources_by_claimant = {
        claimant: {resource for c, resource in claims if c == claimant}
        for claimant, _ in claims
    }
    min_claimant = {
        resource: claimant for claimant, resource in sorted(claims, reverse=True)
    }
    table = pa.Table.from_pylist(
        [
            {"claimant": c, "lowest": min_claimant[r], "resource": r}
            for c, r in sorted(claims)
        ]
    )
    statuses = dict.fromkeys(resources_by_claimant, GRANTED)
    for start, end in pairwise([0, *sorted(boundaries), 100]):
        for claimant, status in resolve_sorted_claims(
            table[start:end].to_batches(), follows_others=start > 0
        ).items():
            statuses[claimant] = max(statuses[claimant], status)
    rejected = find_rejections_sequentially(resources_by_claimant)
    assert statuses[min(resources_by_claimant)] == GRANTED
    assert all(
        status in (UNDECIDED, REFUSED if c in rejected else GRANTED)
        for c, status in statuses.items()
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spread_spark):
    chain = list(range(3000))
    spokes = list(range(5000, 6000))
    edges = [*pairwise(chain), *((5500, spoke) for spoke in spokes), (-1, -1)]
    labelled_nodes = collect_rows(
        connected_components(
            spread_spark.createDataFrame(edges, "a bigint, b bigint"), 1500
        )
    )
    components = groupby(
        sorted(labelled_nodes, key=lambda row: row[::-1]), lambda row: row.component
    )
    assert sorted([row.node for row in rows] for _, rows in components) == [
        [-1],
        chain,
        spokes,
    ]


@few_examples
@given(intervals)
def test_overlap_pairs_and_counts_match_brute_force(spark, slots):
    labelled_slots = [(label, *slot) for label, slot in enumerate(slots)]
    df = spark.createDataFrame(
        labelled_slots, "label int, key int, departs bigint, arrives bigint"
    ).coalesce(2)
    sorted_slots = sorted(labelled_slots, key=lambda row: (row[2], row[0]))
    expected_pairs = [
        (key, label, later_label, min(arrives, later_arrives) - later_departs)
        for (label, key, _, arrives), (
            later_label,
            later_key,
            later_departs,
            later_arrives,
        ) in combinations(sorted_slots, 2)
        if key == later_key and later_departs < arrives
    ]
    assert_same_rows(
        collect_rows(find_overlapping_pairs(df, ["key"], "label")), expected_pairs
    )
    expected_counts = {
        (*slot, sum(label in pair[1:3] for pair in expected_pairs))
        for label, *slot in labelled_slots
    }
    assert_same_rows(
        collect_rows(count_overlaps(df, ["key"])),
        [row for row in expected_counts if row[-1]],
    )


@few_examples
@given(intervals, st.just((-200, 2000)))
@example(
    [
        (0, -50, -10),
        (0, 10, 30),
        (0, 15, 20),
        (0, 30, 40),
        (0, 200, 300),
        (1, -5, 5),
        (1, 100, 110),
    ],
    (0, 100),
)
def test_free_intervals_cover_each_free_minute_exactly_once(
    spark, busy_intervals, time_range
):
    keys_df = spark.createDataFrame([(0,), (1,), (2,)], "key int")
    busy_df = spark.createDataFrame(
        busy_intervals, "key int, departs bigint, arrives bigint"
    ).coalesce(2)
    expected = []
    for key in (0, 1, 2):
        busy_minutes = {
            minute
            for busy_key, departs, arrives in busy_intervals
            if busy_key == key
            for minute in range(departs, arrives)
        }
        free_runs = (
            list(minutes)
            for is_busy, minutes in groupby(
                range(*time_range), busy_minutes.__contains__
            )
            if not is_busy
        )
        expected += [(key, run[0], run[-1] + 1) for run in free_runs]
    assert_same_rows(
        collect_rows(find_free_intervals(keys_df, busy_df, "key", *time_range)),
        expected,
    )


@few_examples
@given(intervals, intervals)
def test_covering_interval_aggregation_matches_brute_force(spark, slots, candidates):
    def covers(interval, slot):
        return (
            interval[0] == slot[0] and interval[1] <= slot[1] and slot[2] <= interval[2]
        )

    slots_df = spark.createDataFrame(
        slots, "key int, departs bigint, arrives bigint"
    ).coalesce(2)
    candidates_df = spark.createDataFrame(
        candidates, "key int, since bigint, until bigint"
    ).coalesce(2)
    start = min(row[1] for row in slots + candidates)
    end = max(row[2] for row in slots + candidates)
    totals_df = aggregate_covering_intervals(
        slots_df,
        candidates_df.withColumn("n", lit(1)),
        ["key"],
        start,
        end,
        {"n": F.sum},
    )
    assert_same_rows(
        collect_rows(totals_df),
        {(*slot, sum(covers(c, slot) for c in candidates) or None) for slot in slots},
    )


@few_examples
@given(
    st.lists(
        st.lists(
            st.integers(-(2**31), 2**31 - 1) | st.integers(65_534, 65_537), min_size=1
        ),
        min_size=8,
    )
)
@example(
    [
        [2**31 - 1, 2**31 - 1],
        [-(2**31), 2**31 - 1],
        [5],
        [1, 1, 1, 9],
        [65_535, 65_536],
        [-1, 0, 70_000],
    ]
)
def test_exact_median_matches_statistics_median(spark, groups):
    df = spark.createDataFrame(
        [(key, v) for key, values in enumerate(groups) for v in values],
        "key int, value int",
    )
    medians_df = exact_median(df.coalesce(2), "key", "value", "median")
    assert dict(collect_rows(medians_df)) == dict(enumerate(map(median, groups)))


@pytest.mark.parametrize(
    ("batch_rows", "left"), [(2, [1, 5]), (10**7, [1, 5]), (10**10, list(range(8)))]
)
def test_prefilter_is_skipped_only_for_very_large_batches(spark, batch_rows, left):
    batch_df = spark.createDataFrame([(1,), (5,)], "id int")
    assert (
        sorted(
            row.id
            for row in collect_rows(
                joins.prefilter_by_batch(spark.range(8), batch_df, batch_rows, ["id"])
            )
        )
        == left
    )


def test_clustering_handles_constant_features_and_fewer_points_than_clusters(spark):
    df = spark.createDataFrame(
        [(0.1, 1.0), (0.1, 1.0), (0.1, 9.0)], "same double, other double"
    )
    clustered_rows = collect_rows(cluster_rows(df, ["same", "other"], 5, "cluster"))
    assert_same_rows(clustered_rows, [(0.1, 1.0, 0), (0.1, 1.0, 0), (0.1, 9.0, 1)])


def test_clustering_separates_two_outlier_groups(spark):
    df = spark.range(20_000).selectExpr(
        "CASE WHEN id < 3 THEN 1000 WHEN id < 6 THEN 3000 ELSE id % 2 END AS value"
    )
    clusters = dict(collect_rows(cluster_rows(df, ["value"], 3, "cluster").distinct()))
    assert clusters == {0: 0, 1: 0, 1000: 1, 3000: 2}
