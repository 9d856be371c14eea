"""Fleet assignment: cover the season with the fewest rotations, then match aircraft capacity to demand."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    transform,
)

from tarmac.operators.auction import assign_by_auction
from tarmac.operators.components import connected_components
from tarmac.operators.numbering import number_within
from tarmac.operators.stacks import match_lifo
from tarmac.plans.flights.routes import MIN_CONNECTION_MINUTES, filter_complete_routes
from tarmac.session import concurrently
from tarmac.sources.scratch import materialize, materialize_counted

# Minimum time between arriving at one airport and departing from another.
FERRY_MINUTES = 12 * 60

EMPTY_SEAT_COST = 1
SPILLED_PASSENGER_COST = 10


def minimize_rotations(
    flights: DataFrame,
    turn_minutes: int = MIN_CONNECTION_MINUTES,
    ferry_minutes: int = FERRY_MINUTES,
) -> DataFrame:
    """Add a ``rotation`` ID that groups timed flights by aircraft, using as few aircraft as possible.

    An aircraft is available only at its arrival airport until the ferry time has elapsed, and anywhere after that.
    The most recent eligible arrival is therefore the least useful to later departures, so greedy LIFO matching is
    optimal. Unmatched departures then draw from a global pool of aircraft that have had time to reposition.
    """
    if not 0 <= turn_minutes <= ferry_minutes:
        raise ValueError(
            "Turning at an airport cannot take longer than moving to another"
        )
    arrivals = flights.selectExpr(
        "destination", f"arrives + {turn_minutes}", "flight_code"
    )
    turnarounds = match_lifo(
        arrivals, flights.select("origin", "departs", "flight_code")
    )
    turnarounds = materialize(
        turnarounds.where(col("waited") < ferry_minutes - turn_minutes)
    )

    def pool_unmatched(side: str, minute_sql: str) -> DataFrame:
        unmatched = flights.join(
            turnarounds.selectExpr(f"{side} AS flight_code"), "flight_code", "left_anti"
        )
        return unmatched.selectExpr("'anywhere'", minute_sql, "flight_code")

    ferries = match_lifo(
        pool_unmatched("offer", f"arrives + {ferry_minutes}"),
        pool_unmatched("demand", "departs"),
    )
    rotations = connected_components(turnarounds.union(ferries).drop("waited")).toDF(
        "flight_code", "rotation"
    )
    return flights.join(rotations, "flight_code", "left").withColumn(
        "rotation", coalesce("rotation", "flight_code")
    )


def misfit_cost(seats: Column, passengers: Column) -> Column:
    return greatest(
        EMPTY_SEAT_COST * (seats - passengers),
        SPILLED_PASSENGER_COST * (passengers - seats),
    )


def assign_aircraft(
    timed_flights: DataFrame,
    passenger_counts: DataFrame,
    seats: DataFrame,
    turn_minutes: int = MIN_CONNECTION_MINUTES,
    ferry_minutes: int = FERRY_MINUTES,
) -> DataFrame:
    """Assign each flight a ``rotation_id`` (the rotation's first flight code) and each rotation its own aircraft.

    ``passenger_counts`` holds each flight's ``passenger_count``. Only capacity matters, so rotations bid on cabin
    sizes. If rotations outnumber aircraft, those that cost the least to leave unassigned get no aircraft.
    """
    cabin_sizes = (
        seats.dropna(subset="aircraft_id")
        .groupBy("aircraft_id")
        .agg(F.count("*").alias("size"))
    )
    flights = (
        filter_complete_routes(timed_flights)
        .join(passenger_counts, "flight_code", "left")
        .fillna(0, "passenger_count")
    )
    fleet, flights = concurrently(
        timed_flights.sparkSession,
        partial(number_within, cabin_sizes, ["size"], ["aircraft_id"], "number"),
        partial(materialize, flights),
    )
    # Flights in a rotation never overlap, so the date range bounds the size of the collected array.
    legs = collect_list(struct("flight_code", "passenger_count")).alias("legs")
    rotations = minimize_rotations(flights, turn_minutes, ferry_minutes).groupBy(
        "rotation"
    )
    rotations, rotation_count = materialize_counted(
        rotations.agg(min_by("flight_code", "departs").alias("bidder"), legs)
    )

    supply = dict(sorted(fleet.groupBy("size").count().collect()))
    supply[0] = max(rotation_count - sum(supply.values()), 0)
    sizes = lit(list(supply)).cast("array<bigint>")

    def compute_cost(size: Column) -> Column:
        return aggregate(
            "legs.passenger_count",
            expr("0L"),
            lambda acc, count: acc + misfit_cost(size, count),
        )

    assigned = assign_by_auction(
        rotations.withColumn("costs", transform(sizes, compute_cost)),
        list(supply.values()),
    )
    assigned = number_within(
        assigned.withColumn("size", sizes[col("kind")]), ["size"], ["bidder"], "number"
    )
    result = rotations.join(
        assigned.join(fleet, ["size", "number"], "left"), "bidder"
    ).select("*", inline("legs"))
    cost = misfit_cost(col("size"), col("passenger_count")).alias("misfit_cost")
    return result.select(
        "flight_code",
        col("bidder").alias("rotation_id"),
        "aircraft_id",
        "passenger_count",
        cost,
    )
