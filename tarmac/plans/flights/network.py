"""All-pairs reachability and earliest-arrival searches over the flight network.

Each iteration expands only the frontier from the previous one and materializes its result to scratch storage.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    collect_list,
    count,
    desc,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from tarmac.functions.times import epoch_minute_to_timestamp
from tarmac.operators.joins import union_by_name
from tarmac.plans.flights.routes import MIN_CONNECTION_MINUTES, ROUTE_KEY
from tarmac.sources.scratch import materialize_counted, materialize_measured

# Maximum estimated join size, in rows, at which an iteration doubles the search depth instead of adding one leg.
DOUBLING_BUDGET = 20_000_000


def airport_reachability(
    schedules: DataFrame, doubling_budget: int = DOUBLING_BUDGET
) -> DataFrame:
    """Return the minimum number of outbound and return legs for each reachable airport pair."""
    edges, metrics = materialize_measured(
        schedules.selectExpr(
            "originating_airport AS origin",
            "destination_airport AS destination",
            "1 AS min_legs",
        )
        .where("origin != destination")
        .distinct(),
        links=count("*"),
        airports=approx_count_distinct("destination"),
    )
    paths = edges
    depth = 1
    frontier_size = metrics["links"]
    while frontier_size:
        use_doubling = frontier_size * metrics["airports"] <= doubling_budget
        frontier = paths.where(f"min_legs = {depth}").selectExpr(
            "origin", "destination AS stop"
        )
        onward_paths = (paths if use_doubling else edges).selectExpr(
            "origin AS stop", "destination", f"min_legs + {depth} AS min_legs"
        )
        extended_paths = (
            frontier.join(onward_paths, "stop")
            .where("origin != destination")
            .drop("stop")
        )
        depth += depth if use_doubling else 1
        shortest_paths = (
            paths.unionByName(extended_paths)
            .groupBy(*ROUTE_KEY)
            .agg(F.min("min_legs").alias("min_legs"))
        )
        paths, frontier_size = materialize_counted(
            shortest_paths, f"min_legs = {depth}"
        )
    return_paths = paths.selectExpr(
        "destination AS origin", "origin AS destination", "min_legs AS return_legs"
    )
    return paths.join(return_paths, list(ROUTE_KEY), "left")


def earliest_arrivals(
    flights: DataFrame, start: datetime, min_layover: int = MIN_CONNECTION_MINUTES
) -> DataFrame:
    """Return the earliest arrival time for each reachable airport pair, departing at or after ``start``."""
    start_minute = -((datetime(1970, 1, 1) - start) // timedelta(minutes=1))
    timetable, metrics = materialize_measured(
        _build_route_timetables(
            flights.where(f"departs >= {start_minute} AND origin != destination")
        ),
        longest=F.max(size("departures")),
    )
    earliest = timetable.selectExpr(
        "stop AS origin", "destination", "arrivals[0] AS arrives", "true AS improved"
    )
    has_updates = metrics["longest"] is not None
    while has_updates:
        extended = _extend_by_one_leg(
            earliest, timetable, metrics["longest"], min_layover
        )
        earliest, has_updates = materialize_counted(extended, "improved")
    return earliest.select(
        *ROUTE_KEY, epoch_minute_to_timestamp("arrives").alias("arrival_time")
    )


def _extend_by_one_leg(
    earliest: DataFrame, timetable: DataFrame, max_departures: int, min_layover: int
) -> DataFrame:
    """Extend each path that ``improved`` in the last iteration with the first feasible flight on every onward route."""
    frontier = earliest.where("improved").selectExpr(
        "origin", "destination AS stop", f"arrives + {min_layover} AS ready"
    )
    feasible = frontier.join(timetable, "stop").where(
        "origin != destination AND ready <= last_departure"
    )
    candidates = _count_missed_departures(feasible, max_departures).selectExpr(
        *ROUTE_KEY, "arrivals[missed] AS offer"
    )
    return (
        union_by_name([earliest.drop("improved"), candidates])
        .groupBy(*ROUTE_KEY)
        .agg(F.min("arrives").alias("known"), F.min("offer").alias("offer"))
        .selectExpr(
            *ROUTE_KEY,
            "least(known, offer) AS arrives",
            "known IS NULL OR offer < known AS improved",
        )
    )


def _build_route_timetables(flights: DataFrame) -> DataFrame:
    """Collect sorted flight times per route, keeping only flights that arrive before all later-departing ones.

    At most one flight remains per departure minute, so the date range bounds the array sizes.
    """
    later_window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy(desc("departs"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flights.groupBy(*ROUTE_KEY, "departs")
        .agg(F.min("arrives").alias("arrives"))
        .withColumn("best_later", F.min("arrives").over(later_window))
        .where("best_later IS NULL OR arrives < best_later")
        .groupBy(*ROUTE_KEY)
        .agg(sort_array(collect_list(struct("departs", "arrives"))).alias("flights"))
        .selectExpr(
            "origin AS stop",
            "destination",
            "flights.departs AS departures",
            "flights.arrives AS arrivals",
        )
        .withColumn("last_departure", array_max("departures"))
    )


def _count_missed_departures(df: DataFrame, max_departures: int) -> DataFrame:
    """Count the ``departures`` before ``ready`` using binary search."""
    df = df.withColumn("missed", lit(0))
    for power in reversed(range(max_departures.bit_length())):
        probe_sql = f"missed + {1 << power}"
        df = df.withColumn(
            "missed",
            expr(f"IF(get(departures, {probe_sql} - 1) < ready, {probe_sql}, missed)"),
        )
    return df
