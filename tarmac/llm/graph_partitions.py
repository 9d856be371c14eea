"""Balanced graph partitioning with a small edge cut."""

import numpy as np

from tarmac.llm.arrays import positions_in_group

# Maximum relative deviation from the average partition size.
MAX_IMBALANCE = 0.1

_WALK_STEPS = 30
_REFINEMENTS = 16


def balanced_partition(
    num_nodes: int, src: np.ndarray, dst: np.ndarray, bisections: int
) -> np.ndarray:
    """Assign each node of an undirected graph to one of ``2 ** bisections`` partitions.

    Recursive spectral bisection produces equal-sized partitions, then single-node moves reduce the edge cut.
    Partitions with nearby ids were split last.
    """
    src, dst = np.r_[src, dst], np.r_[dst, src]
    rng = np.random.default_rng(0)
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(bisections):
        is_internal = partition_ids[src] == partition_ids[dst]
        partition_ids = 2 * partition_ids + _spectral_bisect(
            partition_ids, src[is_internal], dst[is_internal], rng
        )
    for _ in range(_REFINEMENTS):
        _refine_partitions(partition_ids, 1 << bisections, src, dst, rng)
    return partition_ids


def _spectral_bisect(
    partition_ids: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Split each partition at the median of its Fiedler vector, estimated by power iteration of a lazy random walk."""
    sizes = np.bincount(partition_ids)[partition_ids]
    degrees = np.bincount(src, minlength=len(partition_ids))
    fiedler = rng.standard_normal(len(partition_ids))
    for _ in range(_WALK_STEPS):
        fiedler = (np.bincount(src, fiedler[dst], len(partition_ids)) + fiedler) / (
            degrees + 1
        )
        fiedler -= np.bincount(partition_ids, fiedler)[partition_ids] / sizes
        fiedler /= (
            np.sqrt(np.bincount(partition_ids, fiedler**2))[partition_ids]
            + np.finfo(float).tiny
        )
    order = np.lexsort((fiedler, partition_ids))
    in_upper_half = np.empty(len(partition_ids), bool)
    in_upper_half[order] = 2 * positions_in_group(partition_ids[order]) >= sizes[order]
    return in_upper_half


def _refine_partitions(
    partition_ids: np.ndarray,
    num_partitions: int,
    src: np.ndarray,
    dst: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Move nodes in place to the partition they have the most edges to, highest gain first, within balance limits."""
    pair_keys, edge_counts = np.unique(
        src * num_partitions + partition_ids[dst], return_counts=True
    )
    nodes, targets = np.divmod(pair_keys, num_partitions)
    gains = (
        edge_counts
        - np.bincount(
            nodes, edge_counts * (targets == partition_ids[nodes]), len(partition_ids)
        )[nodes]
    )
    # Only a random half of the nodes may move per pass, otherwise neighbours would keep swapping partitions.
    moves = np.flatnonzero((gains > 0) & (rng.random(len(partition_ids)) < 0.5)[nodes])
    moves = moves[np.argsort(-gains[moves], kind="stable")]

    sizes = np.bincount(partition_ids, minlength=num_partitions)
    avg_size = len(partition_ids) / num_partitions
    max_in = np.floor(avg_size * (1 + MAX_IMBALANCE)) - sizes
    max_out = sizes - np.ceil(avg_size * (1 - MAX_IMBALANCE))
    for keys, limits in (
        (nodes, np.ones(len(partition_ids))),
        (targets, max_in),
        (partition_ids[nodes], max_out),
    ):
        order = np.argsort(keys[moves], kind="stable")
        sorted_keys = keys[moves][order]
        moves = moves[
            np.sort(order[positions_in_group(sorted_keys) < limits[sorted_keys]])
        ]
    partition_ids[nodes[moves]] = targets[moves]
