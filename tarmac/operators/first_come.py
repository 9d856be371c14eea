"""First-come, first-served resource allocation, where each claimant is granted all of its claims or none."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import lookup, union_by_name
from tarmac.sources.scratch import materialize, materialize_counted

GRANTED, UNDECIDED, REFUSED = 0, 1, 2


def find_rejected_claimants(
    claims: DataFrame, claimant_col: str, resource_cols: Sequence[str]
) -> DataFrame:
    """Return the claimants that share a resource with an accepted claimant that has a lower ID.

    ``claims`` has one row per claimant and resource, in non-null integer columns, and is read several times.

    A rejected claimant blocks no others, so decisions form dependency chains. Each iteration range-partitions the
    conflicting claims and scans the sorted partitions in parallel. A partition resolves every chain that does not
    depend on an earlier partition. Claimants that conflict with a granted claim are then rejected across all
    partitions, and the rest carry over to the next iteration. Neither a hot resource nor a claimant with many claims
    has to fit in one task. The first partition is always resolved, which guarantees termination.
    """
    resource_cols = list(resource_cols)
    rejected = []
    while True:
        decisions, num_undecided = materialize_counted(
            _resolve_claims_by_range(claims, claimant_col, resource_cols),
            f"verdict = {UNDECIDED}",
        )
        rejected.append(decisions.where(f"verdict = {REFUSED}").select(claimant_col))
        if not num_undecided:
            return union_by_name(rejected)
        allocated = lookup(
            claims, decisions.where(f"verdict = {GRANTED}"), claimant_col, "left_semi"
        ).select(*resource_cols)
        pending = lookup(
            claims, decisions.where(f"verdict = {UNDECIDED}"), claimant_col, "left_semi"
        )
        blocked = materialize(
            lookup(pending, allocated, resource_cols, "left_semi")
            .select(claimant_col)
            .distinct()
        )
        rejected.append(blocked)
        claims = materialize(lookup(pending, blocked, claimant_col, "left_anti"))


def _resolve_claims_by_range(
    claims: DataFrame, claimant_col: str, resource_cols: list[str]
) -> DataFrame:
    bounds = claims.groupBy(*resource_cols).agg(
        F.min(claimant_col).alias("_lowest"), F.max(claimant_col).alias("_highest")
    )
    return (
        lookup(claims, bounds.where("_lowest < _highest"), resource_cols, "inner")
        .select(claimant_col, "_lowest", *resource_cols)
        .repartitionByRange(claimant_col, *resource_cols)
        .sortWithinPartitions(claimant_col)
        .mapInArrow(
            partial(_resolve_partition_claims, claimant_col),
            f"{claimant_col} bigint, verdict int",
        )
        .groupBy(claimant_col)
        .agg(F.max("verdict").alias("verdict"))
    )


def _resolve_partition_claims(
    name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decisions = resolve_sorted_claims(
        batches, follows_others=TaskContext.get().partitionId() > 0
    )
    columns = [
        pa.array(decisions.keys(), pa.int64()),
        pa.array(decisions.values(), pa.int32()),
    ]
    yield pa.record_batch(columns, [name, "verdict"])


def resolve_sorted_claims(
    batches: Iterable[pa.RecordBatch], follows_others: bool
) -> dict[int, int]:
    """Return a decision for each claimant in one sorted partition.

    Each row holds the claimant, the resource's lowest claimant, and the resource columns. If ``follows_others`` is
    set, the first claimant may have more claims in the previous partition, so a resource's availability is unknown
    if that claimant or a lower one requests it.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy().tolist() for column in batch.columns))
    )
    decisions, next_decision_by_resource, boundary_claimant = {}, {}, -inf
    for claimant, group in groupby(rows, itemgetter(0)):
        if follows_others and not decisions:
            boundary_claimant = claimant
        claims = [(row[1], row[2:]) for row in group]
        decision = max(
            next_decision_by_resource.get(resource, GRANTED) for _, resource in claims
        )
        if any(
            min_claimant < claimant and min_claimant <= boundary_claimant
            for min_claimant, _ in claims
        ):
            decision = max(decision, UNDECIDED)
        if decision != REFUSED:
            next_decision = (
                REFUSED
                if decision == GRANTED and claimant > boundary_claimant
                else UNDECIDED
            )
            next_decision_by_resource.update(
                (resource, next_decision) for _, resource in claims
            )
        decisions[claimant] = decision
    return decisions
