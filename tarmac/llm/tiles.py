"""Tiled pairwise matching within groups of any size, without materialising all pairs or loading a group in one task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tarmac.llm.arrays import (
    iter_batch_slices,
    concat_ranges,
    group_offsets,
    rebatch_by_key,
)
from tarmac.operators.components import union_edges
from tarmac.operators.joins import lookup

# A matcher takes a record batch and returns a vectorised predicate over pairs of row indices.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_PAIR_BATCH_SIZE = 1 << 13


def link_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return spanning edges that connect all matching node pairs from the same group and different families.

    ``members`` has ``group``, ``node``, ``weight`` and ``family``, a label shared by nodes known to be connected.
    ``payloads`` has ``node`` and the columns that the matcher reads.

    Each group is split into blocks of about ``block_weight``, and a task compares one tile (one or two blocks) at a
    time. Blocks of a group's largest family are never compared with each other, so large duplicate clusters are cheap.
    A tile skips pairs it has already connected and emits at most one edge per node.
    """
    family_weights = members.groupBy("group", "family").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = family_weights.groupBy("group").agg(
        F.sum("weight").alias("total"),
        F.max(struct("weight", "family")).alias("largest"),
    )
    layouts = group_stats.where("total > largest.weight").selectExpr(
        "group",
        f"IF(total > {block_weight}, largest.family, NULL) AS main",
        f"ceil((total - largest.weight) / {block_weight}) AS mixed_blocks",
        f"IF(total > {block_weight}, ceil(largest.weight / {block_weight}), 0) AS main_blocks",
    )
    block_expr = "IF(family <=> main, mixed_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), mixed_blocks))"
    partner_expr = (
        "explode(sequence(0, mixed_blocks + IF(family <=> main, 0, main_blocks) - 1))"
    )
    assignments = lookup(members, layouts, "group", "inner").selectExpr(
        "*", f"{block_expr} AS block", f"{partner_expr} AS partner"
    )
    tiles = assignments.selectExpr(
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
        "IF(block = partner, family, block) AS side",
        "family",
        "node",
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(batch, matcher)
            for batch in rebatch_by_key(batches, "tile")
        )

    tile_payloads = (
        lookup(tiles, payloads, "node", "inner")
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
    )
    return tile_payloads.mapInArrow(find_edges, "node bigint, other bigint").distinct()


def _find_spanning_edges(batch: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    """Compare each row with the rows of its tile that have a larger ``side``, and return node-to-root edges."""
    tile, side, family, node = (
        batch[name].to_numpy() for name in ("tile", "side", "family", "node")
    )
    side_end, tile_end = (
        np.repeat(ends[1:], np.diff(ends))
        for ends in (group_offsets(tile, side), group_offsets(tile))
    )
    pair_counts = tile_end - side_end
    match_pairs = matcher(batch)
    roots = indices = np.arange(len(batch))
    for row_slice in iter_batch_slices(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(indices[row_slice], pair_counts[row_slice])
        right = concat_ranges(side_end[row_slice], pair_counts[row_slice])
        is_candidate = (roots[left] != roots[right]) & (family[left] != family[right])
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = match_pairs(left, right)
        roots = union_edges(roots, left[is_match], right[is_match])
    is_non_root = roots != indices
    return pa.record_batch(
        {"node": node[is_non_root], "other": node[roots[is_non_root]]}
    )
