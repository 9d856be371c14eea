"""Connected components by iterative graph contraction."""

from collections.abc import Iterator, Sequence
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, collect_set, size

from tarmac.operators.joins import lookup
from tarmac.sources.scratch import materialize_counted, materialize_measured

EDGES_PER_TASK = 1_000_000


def build_group_edges(
    df: DataFrame, group_by: Sequence[str], member_col: str
) -> DataFrame:
    """Build edges from each group's smallest member to its other members, avoiding one edge per pair."""
    bounds = df.groupBy(*group_by).agg(
        F.min(member_col).alias("_lowest"), F.max(member_col).alias("_highest")
    )
    joined = lookup(
        df.select(*group_by, member_col),
        bounds.where("_lowest < _highest"),
        group_by,
        "inner",
    )
    return joined.where(f"_lowest != {member_col}").selectExpr(
        "_lowest AS node", f"{member_col} AS other"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative node of its ``component``.

    Two nodes share a label if and only if a path connects them. Nodes must not be null.

    In each iteration, every partition contracts its edges to one root per local component. Nodes that appear in
    several partitions link those roots, and the links form the next, smaller graph. Roots are chosen by a new hash
    in each iteration, so even a single long path shrinks by a constant factor. Edges are range-partitioned with
    about ``edges_per_task`` per partition, which bounds task memory and splits the edges of high-degree nodes.
    """
    edges, num_edges = materialize_counted(edges.toDF("node", "other"))
    node_type = edges.schema["node"].dataType.simpleString()
    levels = []
    for level in count():
        hashed = edges.selectExpr(
            "*",
            *(
                f"xxhash64({column}, {level}) AS {column}_draw"
                for column in ("node", "other")
            ),
        )
        num_tasks = ceil(num_edges / edges_per_task)
        partitioned = (
            hashed.repartitionByRange(num_tasks, "node_draw", "other_draw")
            if num_tasks > 1
            else hashed.coalesce(1)
        )
        # A node has at most one root per partition.
        local_roots = partitioned.mapInArrow(
            _contract_partition, f"node {node_type}, root {node_type}"
        )
        roots = local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
        roots, metrics = materialize_measured(
            roots.withColumn("component", array_min("roots")),
            links=F.sum(size("roots") - 1),
        )
        levels.append(roots.select("node", "component"))
        if not (num_edges := metrics["links"]):
            break
        edges = (
            roots.selectExpr("explode(roots) AS node", "component AS other")
            .where("node != other")
            .distinct()
        )

    components = levels.pop()
    for finer in reversed(levels):
        coarser = components.selectExpr("node AS component", "component AS merged")
        components = lookup(finer, coarser, "component").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of a union-find forest that maps each index to the smallest index in its component."""
    roots = roots.copy()
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the smallest hash in its partition-local component."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(edges["node"].chunks + edges["other"].chunks)
    hashes = np.concatenate(
        [edges["node_draw"].to_numpy(), edges["other_draw"].to_numpy()]
    )
    order = np.argsort(hashes)
    encoded = endpoints.take(order).dictionary_encode()
    node_indices = np.empty(len(order), dtype=np.int64)
    node_indices[order] = encoded.indices.to_numpy()

    roots = union_edges(np.arange(len(encoded.dictionary)), *np.split(node_indices, 2))
    yield pa.record_batch(
        {"node": encoded.dictionary, "root": encoded.dictionary.take(roots)}
    )
