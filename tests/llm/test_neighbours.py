"""Test graph partitioning and query routing, and check nearest-neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm.distances import find_nearest_rows
from tarmac.llm.graph_partitions import MAX_IMBALANCE, balanced_partition
from tarmac.llm.neighbours import (
    PartitionIndex,
    build_index,
    find_nearest_neighbours,
    search_index,
)
from tarmac.llm.queries import similar_embeddings
from tests.llm import brute_force
from tests.llm.corpora import read_rows
from tests.support import collect_rows


def make_vectors_df(spark, rows):
    columns = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )
    conflicting_columns = (
        f"'extra' AS {name}" for name in ("partition", "score", "shelf")
    )
    return spark.createDataFrame(table).selectExpr("*", *conflicting_columns)


def generate_clustered_vectors(count: int, clusters: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(clusters, 16))[
        rng.integers(clusters, size=count)
    ] + rng.normal(0, 0.35, (count, 16))
    return list(enumerate(points.astype(np.float32).tolist()))


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_knn_graph_partitions_are_balanced_with_low_edge_cut():
    points = np.array([vector for _, vector in generate_clustered_vectors(2000, 16)])
    ids = np.arange(2000)
    src, dst, _ = find_nearest_rows(points, ids, points, ids, 10)
    partition_ids = balanced_partition(2000, src, dst, 3)
    assert (
        np.abs(np.bincount(partition_ids, minlength=8) / 250 - 1).max()
        <= MAX_IMBALANCE + 1e-9
    )
    assert (partition_ids[src] != partition_ids[dst]).mean() < 0.1


def test_ranks_small_distances_exactly_far_from_origin():
    points = np.vstack(
        [np.zeros(8), 1e6 + 1e-4 * np.random.default_rng(0).integers(3, size=(200, 8))]
    )
    ids = np.arange(201)
    rows = list(enumerate(points.tolist()))
    queries, neighbours, distances = find_nearest_rows(points, ids, points, ids, 5)
    expected = brute_force.nearest_neighbours(rows, rows, 5)
    assert list(zip(queries, neighbours, distances, strict=True)) == [
        (query, *rest) for query, _, *rest in expected
    ]


def test_recall_on_unclustered_vectors(spark, folders):
    vectors = read_rows(folders["sample"], "embeddings", "vec_id", "embedding")
    actual = collect_rows(similar_embeddings(spark, folders["sample"], query_every=5))
    expected = brute_force.nearest_neighbours(vectors[::5], vectors)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9


def test_few_probes_give_high_recall_on_clusters_and_exhaustive_search_is_exact(
    spread_spark,
):
    vectors = generate_clustered_vectors(6000, 50)
    # A third of the rows are duplicates of a single vector.
    vectors += [(vec_id, vectors[7][1]) for vec_id in range(6000, 9000)]
    expected = brute_force.nearest_neighbours(vectors[::30], vectors)
    index = build_index(make_vectors_df(spread_spark, vectors))
    queries = make_vectors_df(spread_spark, vectors[::30])
    assert (
        index.sizes.sum() == 9000
        and (probes := index.probes_for(0.97)) <= len(index.sizes) / 4
    )
    actual = sorted(collect_rows(search_index(index, queries, 10, probes)))
    assert recall(actual, expected) >= 0.93
    assert (
        sorted(
            collect_rows(
                search_index(index, queries, 10, probes, block_bytes=80 * 16 * 8)
            )
        )
        == actual
    )
    assert (
        sorted(collect_rows(search_index(index, queries, 10, index.probes_for(1))))
        == expected
    )


def test_saved_index_returns_same_results_in_another_session(
    spark, spread_spark, tmp_path
):
    vectors = generate_clustered_vectors(2000, 16)
    index_dir = str(tmp_path / "index")
    built = build_index(make_vectors_df(spark, vectors))
    built.write(index_dir)
    loaded = PartitionIndex.read(spread_spark, index_dir)
    assert np.array_equal(loaded.recalls, built.recalls) and np.array_equal(
        loaded.router.hidden, built.router.hidden
    )
    before, after = (
        sorted(
            collect_rows(
                search_index(
                    index,
                    make_vectors_df(index.rows.sparkSession, vectors[::20]),
                    10,
                    1,
                )
            )
        )
        for index in (built, loaded)
    )
    assert len(before) == 1000 and after == before
    with pytest.raises(FileExistsError):
        built.write(index_dir)


@pytest.mark.parametrize("count", [0, 1, 5])
def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark, count):
    valid = [
        (-3, [1.0, 0.0]),
        (2**40, [0.0, -1.0]),
        (4, [0.0, 1.0]),
        (5, [1.0, 0.0]),
        (6, [2.0**127, 1.0]),
    ][:count]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    rows = [
        *valid,
        *valid[:2],
        *enumerate(invalid, 10),
        (None, [1.0, 1.0]),
        *[(20, [1.0, 2.0, 3.0])] * bool(count),
    ]
    df = make_vectors_df(spark, rows)
    assert sorted(collect_rows(find_nearest_neighbours(df, df))) == sorted(
        brute_force.nearest_neighbours(valid, valid)
    )
