"""Chain flights into lines of work that one crew can fly, and connect short lines with positioning flights.

A leg is anything that takes a crew from an ``origin`` to a ``destination`` between ``departs`` and ``arrives``:
a flight, a whole duty day, or a positioning (deadhead) flight.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, lit

from tarmac.operators.components import connected_components
from tarmac.operators.joins import lookup
from tarmac.operators.numbering import number_within
from tarmac.operators.timelines import aggregate_as_of
from tarmac.sources.scratch import materialize, materialize_counted


def match_crew_connections(
    legs: DataFrame, rest_minutes: int, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Match each leg (``onward``) to the leg that supplies its crew (``inbound``), within ``partition_cols``.

    At every airport, rested crews form a FIFO queue that serves the departures. A new crew is only added when the
    queue is empty, which minimizes the number of crews. The queue is not simulated row by row: the k-th crew to
    become available is matched to the k-th departure that finds a non-empty queue, and both ranks are derived
    from running totals per airport and minute. Departures and arrivals with a null airport are ignored.
    """
    queue_key = [*partition_cols, "airport"]
    minute_key = [*queue_key, "minute"]
    events_sql = f"stack(2, origin, departs, true, destination, arrives + {rest_minutes}, false) AS (airport, minute, leaves)"
    events = legs.selectExpr(*partition_cols, "leg", events_sql).where(
        "airport IS NOT NULL"
    )
    events = number_within(events, [*minute_key, "leaves"], ["leg"], "place")
    window = Window.partitionBy(*queue_key).orderBy("minute")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = (
        events.groupBy(*minute_key)
        .agg(
            count_if("leaves").alias("leaving"), expr("count_if(NOT leaves) AS joining")
        )
        .withColumns(
            {
                "left": F.sum("leaving").over(window),
                "joined": F.sum("joining").over(window),
            }
        )
        .withColumn(
            "called_in",
            greatest(expr("max(left - joined)").over(preceding_window), lit(0)),
        )
    )
    queue_rank = expr(
        "place + IF(leaves, left - leaving - called_in, joined - joining)"
    )
    return (
        lookup(events, running_totals, minute_key, "inner")
        .withColumn("ticket", queue_rank)
        .where("ticket <= joined")
        .groupBy(*queue_key, "ticket")
        .agg(
            expr("max(IF(leaves, NULL, leg)) AS inbound"),
            expr("max(IF(leaves, leg, NULL)) AS onward"),
        )
        .where("onward IS NOT NULL")
        .select(*partition_cols, "inbound", "onward")
    )


def chain_legs(legs: DataFrame, connections: DataFrame) -> DataFrame:
    """Add a ``chain`` column identifying each leg's connected component in the graph of crew connections."""
    chains = connected_components(connections.select("inbound", "onward")).toDF(
        "leg", "chain"
    )
    return legs.join(chains, "leg", "left").withColumn(
        "chain", coalesce("chain", "leg")
    )


def find_positioning_flights(
    legs: DataFrame, flights: DataFrame, rest_minutes: int
) -> DataFrame:
    """Find the flights (``ride``) that position spare crews for legs (``onward``) that would otherwise need a new crew.

    Each such leg is traced back to the busiest airport from which it is reachable, over any number of flights.
    With time and direction reversed, the same steps find the crews that have no onward leg where they land, and
    route them to the busiest reachable airport. Spare crews and uncrewed legs are then matched FIFO at that hub.
    """
    legs = _expand_both_directions(legs)
    flights = _expand_both_directions(flights)
    matched_legs = match_crew_connections(legs, rest_minutes, ["sense"]).selectExpr(
        "sense", "onward AS leg"
    )
    airport_traffic = materialize(flights.groupBy("origin").count())

    def with_initial_path(df: DataFrame) -> DataFrame:
        path_sql = "struct(struct(count, origin) AS hub, departs AS leaves, CAST(array() AS array<string>) AS rides)"
        return (
            lookup(df, airport_traffic, "origin")
            .withColumn("way", expr(path_sql))
            .drop("count")
        )

    flights = with_initial_path(flights)
    improving = True
    while improving:
        flights, improving = materialize_counted(
            _propagate_hub_paths(flights, flights, rest_minutes), "improved"
        )
    unmatched_legs = with_initial_path(
        legs.join(matched_legs, ["sense", "leg"], "left_anti")
    )
    hub_paths = materialize(
        _propagate_hub_paths(unmatched_legs, flights, rest_minutes).selectExpr(
            "concat(sense, ' ', leg) AS leg",
            "IF(sense = 1, way.hub.origin, NULL) AS origin",
            "IF(sense = 1, NULL, way.hub.origin) AS destination",
            "way.leaves AS departs",
            "-way.leaves AS arrives",
            "way.rides",
        )
    )
    matched_paths = match_crew_connections(hub_paths, rest_minutes).selectExpr(
        "onward", "explode(array(inbound, onward)) AS leg"
    )
    return matched_paths.join(hub_paths, "leg").selectExpr(
        "onward", "explode(rides) AS ride"
    )


def _expand_both_directions(legs: DataFrame) -> DataFrame:
    forward_sql = "1, origin, destination, departs, arrives"
    reverse_sql = "-1, destination, origin, -arrives, -departs"
    columns = "sense, origin, destination, departs, arrives"
    return legs.selectExpr(
        "leg", f"stack(2, {forward_sql}, {reverse_sql}) AS ({columns})"
    )


def _propagate_hub_paths(
    legs: DataFrame, flights: DataFrame, rest_minutes: int
) -> DataFrame:
    """Replace each leg's path (``way``) with one via a connecting inbound flight, if that starts at a busier hub."""
    airport_key = ["sense", "origin"]
    arrivals = flights.groupBy(
        "sense",
        expr("destination AS origin"),
        expr(f"arrives + {rest_minutes} AS minute"),
    )
    arrivals = arrivals.agg(
        expr(
            "max(struct(way.hub, way.leaves, array_append(way.rides, leg) AS rides)) AS offer"
        )
    )
    departures = legs.withColumn("minute", col("departs"))
    return (
        lookup(
            departures,
            aggregate_as_of(departures, arrivals, airport_key, offer=F.max("offer")),
            [*airport_key, "minute"],
        )
        .withColumn("improved", expr("offer.hub > way.hub"))
        .withColumn("way", expr("IF(improved, offer, way)"))
        .drop("minute", "offer")
    )
