"""Near-optimal capacitated assignment using the auction algorithm on parallel blocks.

Bidders and capacity units are partitioned into blocks of bounded size, and each block is solved exactly. Prices
averaged across blocks give a lower bound on the global cost. While the optimality gap is too large, bidders are
repartitioned along with their assigned units and solved again, which never increases the cost. See Bertsekas and
Castañon, "The Auction Algorithm for the Transportation Problem" (1989).
"""

import logging
from collections.abc import Sequence
from heapq import heapreplace
from itertools import accumulate, count
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
    zip_with,
)

from tarmac.operators.joins import union_by_name
from tarmac.operators.numbering import number_rows
from tarmac.sources.scratch import materialize_counted, materialize_measured

_log = logging.getLogger(__name__)

BIDDERS_PER_TASK = 20_000
OPTIMALITY_GAP = 0.01

# Epsilon scaling: each auction round divides the minimum bid increment by this factor.
_STEP_FACTOR = 6


def assign_by_auction(
    bidders: DataFrame,
    capacities: Sequence[int],
    gap: float = OPTIMALITY_GAP,
    bidders_per_task: int = BIDDERS_PER_TASK,
) -> DataFrame:
    """Assign a ``kind`` to each ``bidder`` subject to ``capacities``. ``costs`` holds one integer cost per kind.

    The total cost is guaranteed to be within a relative ``gap`` of the optimum, unless repartitioning stops improving
    it, in which case a warning is logged. A problem that fits in one block is solved exactly. The result does not
    depend on the input partitioning.
    """
    bidders, num_bidders = materialize_counted(bidders.select("bidder", "costs"))
    capacities = [min(capacity, num_bidders) for capacity in capacities]
    if (num_units := sum(capacities)) < num_bidders:
        raise ValueError(f"{num_bidders} bidders cannot share {num_units} units")

    # Balance the problem with zero-cost dummy bidders that absorb the spare capacity.
    dummy_bidders = bidders.sparkSession.range(num_bidders + 1, num_units + 1)
    dummy_bidders = dummy_bidders.selectExpr(
        "id AS number", f"array_repeat(0L, {len(capacities)}) AS costs"
    )
    initial_kind = size(
        F.filter(
            lit(list(accumulate(capacities))), lambda boundary: boundary < col("number")
        )
    )
    assignment = union_by_name(
        [number_rows(bidders, [xxhash64("bidder"), "bidder"], "number"), dummy_bidders]
    )
    assignment = assignment.withColumns(
        {"kind": initial_kind.cast("bigint"), "price": lit(0.0)}
    )

    num_blocks = ceil(num_units / bidders_per_task)
    cost = inf
    bound = -inf
    for iteration in count():
        block = pmod(
            xxhash64("number", lit(iteration)) if iteration else col("number"),
            lit(max(num_blocks, 1)),
        )
        reassigned = (
            assignment.withColumn("block", block)
            .groupBy("block")
            .applyInArrow(_reassign_block, assignment.schema.toNullable())
        )
        assignment, metrics = materialize_measured(
            reassigned, cost=expr("sum(costs[int(kind)])")
        )
        if num_blocks <= 1:
            break
        improved = metrics["cost"] < cost
        cost = metrics["cost"]
        bound = max(bound, _lower_bound(assignment, capacities))
        if cost <= (1 + gap) * bound:
            break
        if not improved:
            _log.warning(
                "The assignment costs %d and stopped improving, but only %.0f is proven needed",
                cost,
                bound,
            )
            break
    return assignment.where("bidder IS NOT NULL").selectExpr(
        "bidder", "int(kind) AS kind"
    )


def run_auction(
    costs: np.ndarray, capacities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost assignment of rows to kinds that fills all capacities, and the price of each kind.

    ``costs`` must be integer-valued. Each bidder takes the cheapest unit of its best kind and raises that unit's price
    by its margin over the second-best kind, plus epsilon. The result is optimal once epsilon < 1 / number of bidders.
    """
    kinds, prices = np.zeros(len(costs), np.int64), np.zeros(len(capacities))
    epsilon = max(float(np.ptp(costs)), 1.0)
    min_epsilon = 1 / (len(costs) + 1)
    while len(capacities) > 1 and epsilon > min_epsilon:
        epsilon, prices = (
            max(epsilon / _STEP_FACTOR, min_epsilon),
            prices - prices.min(),
        )
        bid_heaps = [
            [(price, -1)] * capacity
            for price, capacity in zip(prices.tolist(), capacities, strict=True)
        ]
        for bidder in range(len(costs)):
            while bidder >= 0:
                totals = costs[bidder] + prices
                best = kinds[bidder] = totals.argmin()
                totals[best] = inf
                _, bidder = heapreplace(
                    bid_heaps[best],
                    (float(totals.min() - costs[bidder, best]) + epsilon, bidder),
                )
                prices[best] = bid_heaps[best][0][0]
    return kinds, prices


def _reassign_block(block: pa.Table) -> pa.Table:
    """Reassign a block's units among its bidders. Prices are centred on zero, since only their differences matter."""
    block = block.sort_by("number")
    block_kinds, capacities = np.unique(block["kind"].to_numpy(), return_counts=True)
    costs = block["costs"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    kinds, prices = run_auction(costs[:, block_kinds].astype(float), capacities)
    reassigned = block.drop_columns(["kind", "price", "block"]).append_column(
        "kind", pa.array(block_kinds[kinds])
    )
    return reassigned.append_column(
        "price", pa.array(prices[kinds] - prices[kinds].mean())
    )


def _lower_bound(assignment: DataFrame, capacities: Sequence[int]) -> float:
    """Compute the dual bound at average prices: min(cost + price) summed over bidders, minus the price of all units."""
    avg_prices = dict(
        assignment.groupBy("kind")
        .agg(avg(col("price").cast("decimal(30, 4)")))
        .collect()
    )
    prices = np.array(
        [avg_prices.get(kind, inf) for kind in range(len(capacities))], float
    )
    min_cost = array_min(
        zip_with("costs", lit(prices), lambda cost, price: cost + price)
    ).cast("decimal(30, 4)")
    return float(
        assignment.agg(F.sum(min_cost)).first()[0]
        - sum(price * capacities[kind] for kind, price in avg_prices.items())
    )
