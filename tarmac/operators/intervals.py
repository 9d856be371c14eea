"""Operators on half-open intervals ``[departs, arrives)``, measured in minutes.

Intervals are non-empty and last a few days at most. Two intervals overlap if each starts before the other ends.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from tarmac.operators.first_come import find_rejected_claimants
from tarmac.operators.joins import lookup, union_by_name
from tarmac.operators.timelines import aggregate_as_of
from tarmac.sources.scratch import materialize

INTERVAL_COLUMNS = ("departs", "arrives")

# Time is split into bins of 2 ** bits minutes, which limits skew by spreading a hot key across all bins.
_PAIRING_BIN_BITS = 8
_COUNTING_BIN_BITS = 10


def find_overlapping_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the overlapping interval pairs for each key, with ``earlier`` and ``later`` IDs and ``overlap_minutes``.

    Each interval is joined only to those that start in a time bin it spans, so the cost scales with the output size.
    """
    earlier = df.selectExpr(
        *keys,
        f"{id_col} AS earlier",
        *INTERVAL_COLUMNS,
        _explode_bins_sql(_PAIRING_BIN_BITS),
    )
    later = df.selectExpr(
        *keys,
        f"{id_col} AS later",
        "departs AS later_departs",
        "arrives AS later_arrives",
        f"shiftright(departs, {_PAIRING_BIN_BITS}) AS cell",
    )
    return (
        earlier.join(later, [*keys, "cell"])
        .where(
            "later_departs < arrives AND (departs < later_departs OR departs = later_departs AND earlier < later)"
        )
        .selectExpr(
            *keys,
            "earlier",
            "later",
            "least(arrives, later_arrives) - later_departs AS overlap_minutes",
        )
    )


def count_overlaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the other rows that overlap each distinct key and interval as ``overlap_count``, omitting zero counts.

    This uses a sweep line instead of generating pairs. Within a time bin, the count is the number of rows that start
    before the interval ends, minus those that have ended by its start. Two intervals that both start in earlier bins
    have already been counted there.
    """
    bin_window = Window.partitionBy(*keys, "cell")
    endpoints = (
        df.groupBy(*keys, *INTERVAL_COLUMNS)
        .agg(count("*").alias("copies"))
        .selectExpr("*", _explode_bins_sql(_COUNTING_BIN_BITS))
        .withColumn("in_cell", F.sum("copies").over(bin_window))
        .where("in_cell > 1")
        .selectExpr(
            "*",
            f"shiftright(departs, {_COUNTING_BIN_BITS}) < cell AS reaches_in",
            "stack(2, departs, true, arrives, false) AS (minute, is_departure)",
        )
    )
    running_window = bin_window.orderBy("minute", "is_departure").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_counts = endpoints.withColumns(
        {
            "departed": expr("sum(IF(is_departure, copies, 0))").over(running_window),
            "departed_here": expr(
                "sum(IF(is_departure AND NOT reaches_in, copies, 0))"
            ).over(running_window),
            "arrived": expr("sum(IF(is_departure, 0, copies))").over(running_window),
        }
    )
    delta_sql = "IF(reaches_in, IF(is_departure, 0, departed_here), IF(is_departure, -arrived, departed - 1))"
    bin_counts = (
        running_counts.groupBy(*keys, "cell", *INTERVAL_COLUMNS)
        .agg(expr(f"sum({delta_sql}) AS others"))
        .where("others > 0")
    )
    return bin_counts.groupBy(*keys, *INTERVAL_COLUMNS).agg(
        F.sum("others").alias("overlap_count")
    )


def find_rejected_intervals(
    incoming: DataFrame, existing: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the IDs of incoming intervals that overlap an existing or earlier accepted interval with the same key.

    ``order_by`` uniquely identifies an incoming interval. Two intervals overlap if and only if one contains the
    other's start, so each key's incoming start minutes are numbered and each interval claims the numbers it contains.
    """
    incoming = incoming.selectExpr(
        order_by, key, "departs", "arrives - 1 AS last_minute"
    )
    events = (
        incoming.selectExpr(key, "departs AS minute", "1 AS offered")
        .unionByName(
            existing.selectExpr(key, "departs AS minute", "arrives"),
            allowMissingColumns=True,
        )
        .groupBy(key, "minute")
        .agg(F.max("offered").alias("offered"), F.max("arrives").alias("arrives"))
    )
    endpoints = incoming.selectExpr(
        "*", "explode(array(departs, last_minute)) AS minute"
    )
    running_stats = aggregate_as_of(
        endpoints,
        events,
        [key],
        departure=count("offered"),
        held_until=F.max("arrives"),
    )
    spans = materialize(
        lookup(endpoints, running_stats, [key, "minute"])
        .groupBy(order_by, key)
        .agg(
            expr("sequence(min(departure), max(departure)) AS departures"),
            expr("bool_or(held_until > departs) IS TRUE AS blocked"),
        )
    )
    claims = spans.where("NOT blocked").selectExpr(
        order_by, key, "explode(departures) AS departure"
    )
    return (
        spans.where("blocked")
        .select(order_by)
        .union(find_rejected_claimants(claims, order_by, [key, "departure"]))
    )


def find_free_intervals(
    resources: DataFrame, busy: DataFrame, key: str, start: int, end: int
) -> DataFrame:
    """Return each resource's free intervals ``[since, until)`` between ``start`` and ``end``.

    ``resources`` has one row per ``key``. Busy intervals may overlap. They are deduplicated by key and start minute
    before the window is applied, so the size of a window partition is bounded by the time range.
    """
    deduplicated = busy.groupBy(key, "departs").agg(F.max("arrives").alias("arrives"))
    # An empty sentinel at the end closes each resource's last free interval and stops later intervals reopening it.
    sentinels = resources.selectExpr(key, f"{end}L AS departs", f"{end}L AS arrives")
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("departs")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = union_by_name([deduplicated, sentinels]).select(
        key,
        greatest(F.max("arrives").over(preceding_window), lit(start)).alias("since"),
        least("departs", lit(end)).alias("until"),
    )
    return gaps.where("since < until").join(resources, key)


def aggregate_covering_intervals(
    slots: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    start: int,
    end: int,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each distinct key and slot, aggregate the intervals with ``since <= departs`` and ``until >= arrives``.

    ``aggregations`` maps columns of ``intervals`` to aggregate functions that can be applied in stages, such as ``sum``
    or ``min``. Slots with no covering interval get null aggregates. All minutes must lie between ``start`` and ``end``.

    This avoids a range join between slots and intervals. The range from each interval's ``since`` onwards is decomposed
    into a few aligned blocks of power-of-two length, as in a Fenwick tree. A slot's start falls in one block per level,
    and within a block only the condition on ``until`` remains, which is evaluated as a running aggregate.
    """
    block_keys = [*keys, "level", "block"]
    levels_sql = f"explode(sequence(0, {(end - start + 1).bit_length() - 1})) AS level"
    agg_exprs = [
        agg_func(column).alias(column) for column, agg_func in aggregations.items()
    ]
    interval_blocks = (
        intervals.groupBy(*keys, "since", "until")
        .agg(*agg_exprs)
        .selectExpr("*", levels_sql)
        .withColumn("block", expr(f"shiftright(since - ({start}), level) + 1"))
        .where(f"block & 1 = 1 AND shiftleft(block, level) <= until - ({start})")
        .groupBy(*block_keys, col("until").alias("minute"))
        .agg(*agg_exprs)
    )
    probes = (
        slots.select(*keys, *INTERVAL_COLUMNS)
        .distinct()
        .selectExpr("*", "arrives AS minute", levels_sql)
        .withColumn("block", expr(f"shiftright(departs - ({start}) + 1, level)"))
        .where("block & 1 = 1")
    )
    running_aggs = {
        column: agg_func(column) for column, agg_func in aggregations.items()
    }
    block_totals = aggregate_as_of(
        probes, interval_blocks, block_keys, ahead=True, **running_aggs
    )
    return (
        lookup(probes, block_totals, [*block_keys, "minute"])
        .groupBy(*keys, *INTERVAL_COLUMNS)
        .agg(*agg_exprs)
    )


def _explode_bins_sql(bits: int) -> str:
    return f"explode(sequence(shiftright(departs, {bits}), shiftright(arrives - 1, {bits}))) AS cell"
