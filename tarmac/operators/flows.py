"""Distributed maximum flow and minimum cuts.

Arcs are partitioned into regions of bounded size, so regions share nodes but never capacity. A node's label is the
minimum number of regions crossed by a residual path to the target. All regions push their nodes' excess to nodes with
lower labels in parallel, and labels are recomputed until no excess can reach the target. Labels never decrease, which
guarantees termination. See Shekhovtsov and Hlaváč, "A Distributed Mincut/Maxflow Algorithm Combining Path
Augmentation and Push-Relabel" (2013).
"""

from collections import deque
from collections.abc import Callable, Sequence
from itertools import count
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from tarmac.operators.joins import lookup
from tarmac.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# A region is stored in flat arrays at tens of bytes per arc. Each additional region on a path costs more iterations.
ARCS_PER_TASK = 2_000_000

SOURCE, SINK = -1, -2
INFINITE_CAPACITY = 1 << 60

# Sentinel distance for nodes that cannot reach a target.
_INFINITE_DISTANCE = (1 << 30) - 1


def compute_maximum_flow(
    arcs: DataFrame, partition_cols: Sequence[str], arcs_per_task: int = ARCS_PER_TASK
) -> DataFrame:
    """Add a maximum ``flow`` from ``SOURCE`` to ``SINK`` to arcs with a ``tail``, ``head`` and integer ``capacity``.

    ``in_cut`` flags the arcs of the minimum cut closest to the sink, whose capacities sum to the total flow.
    ``bottleneck`` flags the arcs in every minimum cut, where raising that arc's capacity alone would increase the flow.

    Arcs are range-partitioned into regions by ``partition_cols``. Any ordering yields a maximum flow, but fewer
    iterations are needed if paths cross few regions. No arc may enter the source or leave the sink. Other columns
    pass through.
    """
    arcs, num_arcs = materialize_counted(
        arcs.withColumn("flow", expr(f"bigint(IF(tail = {SOURCE}, capacity, 0))"))
    )
    network = _PartitionedNetwork(arcs, partition_cols, ceil(num_arcs / arcs_per_task))
    to_sink = network.drain(SINK)
    # Return the remaining excess to the source. It crosses no node that can reach the sink, so to_sink stays valid.
    network.drain(SOURCE)
    from_source = network.labels(
        SOURCE, network.arcs.withColumns({"tail": col("head"), "head": col("tail")})
    )

    flagged = network.arcs
    for endpoint, nodes, flag in (
        ("tail", from_source, "_fed"),
        ("tail", to_sink, "_beyond"),
        ("head", to_sink, "_free"),
    ):
        flagged = lookup(
            flagged,
            nodes.selectExpr(f"node AS {endpoint}", f"true AS {flag}"),
            endpoint,
        ).fillna(False, flag)
    return flagged.selectExpr(
        *arcs.columns, "_free AND NOT _beyond AS in_cut", "_free AND _fed AS bottleneck"
    )


class _PartitionedNetwork:
    """A flow network that tracks each arc's region and current flow, and the regions each node belongs to."""

    def __init__(
        self, arcs: DataFrame, partition_cols: Sequence[str], num_regions: int
    ):
        self.is_split = num_regions > 1
        if self.is_split:
            partitioned = arcs.repartitionByRange(
                num_regions, *partition_cols, xxhash64(*arcs.columns)
            )
            self.arcs = materialize(
                partitioned.withColumn("region", spark_partition_id())
            )
        else:
            self.arcs = arcs.withColumn("region", lit(0))
        self.members = materialize(
            self.arcs.selectExpr(
                "region", "explode(array(tail, head)) AS node"
            ).distinct()
        )

    def drain(self, target: int) -> DataFrame:
        """Push as much excess as possible to ``target``, and return the nodes that can still reach it."""
        while True:
            labels = self.labels(target, self.arcs)
            nodes, max_active_label = self._with_excess(labels)
            if not max_active_label:
                return labels
            for sweeps_left in reversed(range(max_active_label)):
                self.arcs = materialize(
                    self._by_region(
                        self.arcs, nodes, _discharge, self.arcs.schema.toNullable()
                    )
                )
                if sweeps_left:
                    nodes, _ = self._with_excess(labels)

    def labels(self, target: int, arcs: DataFrame) -> DataFrame:
        """Return nodes with a path to ``target``, with their ``label`` and the path's first region (``owner``)."""
        visited = arcs.sparkSession.sql(
            f"SELECT {target}L AS node, 0 AS label, -1 AS owner"
        )
        for label in count(1):
            reached = self._by_region(
                arcs,
                visited.where(f"label = {label - 1}"),
                _find_nodes_reaching_targets,
                "node bigint, owner int",
            )
            candidates = visited.union(
                reached.selectExpr("node", f"{label} AS label", "owner")
            ).groupBy("node")
            nearest = candidates.agg(
                F.min("label").alias("label"),
                expr("min(struct(label, owner)).owner AS owner"),
            )
            visited, num_new = materialize_counted(nearest, f"label = {label}")
            if not (num_new and self.is_split):
                return visited

    def _with_excess(self, labels: DataFrame) -> tuple[DataFrame, int | None]:
        """Return the labelled nodes with their excess flow, and the highest label among nodes with positive excess."""
        flow_deltas = self.arcs.where("flow > 0").selectExpr(
            "stack(2, head, flow, tail, -flow) AS (node, gain)"
        )
        excess = (
            flow_deltas.where(f"node NOT IN ({SOURCE}, {SINK})")
            .groupBy("node")
            .agg(F.sum("gain").alias("excess"))
        )
        nodes = labels.join(excess, "node", "left").fillna(0, "excess")
        nodes, metrics = materialize_measured(
            nodes, farthest=expr("max(IF(excess > 0, label, NULL))")
        )
        return nodes, metrics["farthest"]

    def _by_region(
        self,
        arcs: DataFrame,
        nodes: DataFrame,
        func: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        region_nodes = self.members.toDF("region", "node").join(nodes, "node")
        return (
            arcs.groupBy("region")
            .cogroup(region_nodes.groupBy("region"))
            .applyInArrow(func, schema)
        )


def _find_nodes_reaching_targets(arcs: pa.Table, goals: pa.Table) -> pa.Table:
    """Return the nodes with a residual path to any of ``goals`` within one region."""
    nodes = np.empty(0, np.int64)
    if len(goals):
        graph = ResidualGraph(arcs)
        distances = graph.distances(
            graph.places(goals["node"]), np.ones(len(graph.nodes), bool)
        )
        nodes = graph.nodes[distances < _INFINITE_DISTANCE]
    return pa.table({"node": nodes, "owner": pa.repeat(arcs["region"][0], len(nodes))})


def _discharge(arcs: pa.Table, nodes: pa.Table) -> pa.Table:
    """Push excess from the nodes a region owns to nodes with lower labels, as far as its residual capacity allows."""
    owned_excess = np.where(
        nodes["owner"].to_numpy() == nodes["region"].to_numpy(),
        nodes["excess"].to_numpy(),
        0,
    )
    if not owned_excess.any():
        return arcs
    graph = ResidualGraph(arcs)
    labels = np.full(len(graph.nodes), inf)
    indices = graph.places(nodes["node"])
    labels[indices] = nodes["label"].to_numpy()
    for label in np.unique(labels[indices][owned_excess > 0]):
        excess = np.zeros(len(labels), np.int64)
        excess[indices] = owned_excess * (labels[indices] == label)
        graph.push(excess, np.flatnonzero(labels < label), labels == label)
    return arcs.set_column(
        arcs.column_names.index("flow"), "flow", pa.array(graph.flows(), pa.int64())
    )


class ResidualGraph:
    """The residual graph of one region, with a forward and a reverse edge per arc.

    Edges use compressed sparse row (CSR) layout: node ``i`` has the outgoing edges ``starts[i]:starts[i + 1]``.
    For each edge, ``room`` holds its residual capacity and ``twins`` the index of its reverse edge.
    """

    def __init__(self, arcs: pa.Table):
        tails, heads, capacities, flows = (
            arcs[name].to_numpy() for name in ("tail", "head", "capacity", "flow")
        )
        self.nodes, edge_tails = np.unique(
            np.column_stack([tails, heads]).ravel(), return_inverse=True
        )
        # Self-loops carry no useful flow, so sort them after the last node's edges, where they are never visited.
        edge_tails[np.repeat(tails == heads, 2)] = len(self.nodes)
        order = np.argsort(edge_tails, kind="stable")
        edges = np.empty(len(order), np.int32)
        edges[order] = np.arange(len(order))
        self.starts = np.searchsorted(edge_tails[order], np.arange(len(self.nodes) + 1))
        self.ends = edge_tails[order ^ 1].astype(np.int32)
        self.twins = edges[order ^ 1]
        self._back = edges[1::2]
        self.room = np.column_stack([capacities - flows, flows]).ravel()[order]

    def places(self, nodes: pa.ChunkedArray) -> np.ndarray:
        return np.searchsorted(self.nodes, nodes.to_numpy())

    def flows(self) -> np.ndarray:
        return self.room[self._back]

    def distances(self, goals: np.ndarray, traversable: np.ndarray) -> np.ndarray:
        """Return each traversable node's distance to ``goals`` in residual edges, using level-synchronous BFS."""
        distances = np.full(len(self.nodes), _INFINITE_DISTANCE, np.int32)
        unvisited = traversable.copy()
        has_reverse_capacity = (self.room != 0)[self.twins]
        frontier = goals
        distance = 0
        while len(frontier):
            distances[frontier], unvisited[frontier] = distance, False
            stops = self.starts[frontier + 1]
            degrees = stops - self.starts[frontier]
            edges = np.repeat(stops - degrees.cumsum(), degrees) + np.arange(
                degrees.sum()
            )
            neighbours = self.ends[edges[has_reverse_capacity[edges]]]
            reached = np.sort(neighbours[unvisited[neighbours]])
            frontier = np.concatenate(
                [reached[:1], reached[1:][reached[1:] != reached[:-1]]]
            )
            distance = distance + 1
        return distances

    def push(
        self, excess: np.ndarray, goals: np.ndarray, traversable: np.ndarray
    ) -> None:
        """Run push-relabel with periodic global relabelling until no excess can reach ``goals``."""
        while True:
            heights = self.distances(goals, traversable)
            active = np.flatnonzero(
                (excess != 0) & (heights > 0) & (heights < _INFINITE_DISTANCE)
            )
            if not len(active):
                return
            highest_first = active[np.argsort(-heights[active], kind="stable")]
            self._work_off(deque(highest_first.tolist()), excess.data, heights.data)

    def _work_off(self, queue: deque, excess: memoryview, heights: memoryview) -> None:
        """Discharge each queued node to its lowest neighbours, enqueuing those that become active."""
        starts = self.starts.data
        heads = self.ends.data
        reverse_edges = self.twins.data
        residual = self.room.data
        relabel_budget = len(heights) // 4 + 1
        while queue and relabel_budget > 0:
            node = queue.popleft()
            remaining = excess[node]
            edges = range(starts[node], starts[node + 1])
            while remaining:
                min_height = _INFINITE_DISTANCE
                for edge in edges:
                    if residual[edge] and (height := heights[heads[edge]]) < min_height:
                        min_height, best_edge = height, edge
                relabel_budget -= min_height >= heights[node]
                if min_height == _INFINITE_DISTANCE:
                    heights[node] = _INFINITE_DISTANCE
                    break
                heights[node] = min_height + 1
                amount = min(remaining, residual[best_edge])
                neighbour = heads[best_edge]
                if min_height and not excess[neighbour]:
                    queue.append(neighbour)
                residual[best_edge] -= amount
                residual[reverse_edges[best_edge]] += amount
                excess[neighbour] += amount
                remaining -= amount
            excess[node] = remaining
