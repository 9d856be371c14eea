"""Route travellers without a return booking home on vacant seats, as a maximum flow problem."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, count_if, lag, shiftleft

from tarmac.operators.flows import (
    ARCS_PER_TASK,
    SINK,
    SOURCE,
    INFINITE_CAPACITY,
    compute_maximum_flow,
)
from tarmac.operators.joins import lookup, union_by_name
from tarmac.operators.numbering import number_rows
from tarmac.plans.bookings.parties import count_travellers_per_flight
from tarmac.plans.bookings.repairs import pair_bookings
from tarmac.plans.flights.routes import (
    MIN_CONNECTION_MINUTES,
    get_stored_timed_flights,
    filter_complete_routes,
)
from tarmac.plans.seats.seat_maps import count_set_bits, build_stored_seat_map
from tarmac.session import concurrently
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import Tables

HOME_AIRPORT = "QQV"


def flights_with_travellers_away(tables: Tables, home: str) -> DataFrame:
    """Return timed flights with ``vacant_count`` and ``away_count``, the number of one-way travellers from ``home``."""
    bookings = tables.bookings
    passengers = tables.passengers
    round_trips = pair_bookings(bookings, tables.flights, tables.flight_schedules)
    bookings_with_passengers = passengers.selectExpr(
        "booking_number AS return_booking"
    ).distinct()
    round_trip_bookings = round_trips.join(
        bookings_with_passengers, "return_booking", "left_semi"
    )
    round_trip_bookings = round_trip_bookings.selectExpr(
        "explode(array(outbound_booking, return_booking)) AS booking_number"
    )

    flights = filter_complete_routes(get_stored_timed_flights(tables))
    outbound_flights = flights.where(
        (col("origin") == home) & (col("destination") != home)
    )
    one_way_bookings = lookup(
        bookings, outbound_flights, "flight_code", "left_semi"
    ).join(round_trip_bookings, "booking_number", "left_anti")
    away_counts = count_travellers_per_flight(
        one_way_bookings,
        passengers.join(one_way_bookings, "booking_number", "left_semi"),
    )
    vacant_counts = (
        build_stored_seat_map(tables)
        .groupBy("flight_code")
        .agg(count_set_bits("vacant").alias("vacant_count"))
    )
    materialize_tasks = (
        partial(materialize, df)
        for df in (vacant_counts, away_counts.toDF("flight_code", "away_count"))
    )
    for counts in concurrently(tables.spark, *materialize_tasks):
        flights = flights.join(counts, "flight_code", "left").fillna(
            0, counts.columns[1]
        )
    return flights


def bring_travellers_home(
    flights: DataFrame,
    home: str,
    connection_minutes: int = MIN_CONNECTION_MINUTES,
    arcs_per_task: int = ARCS_PER_TASK,
) -> DataFrame:
    """Route as many one-way travellers home as possible, using any flights with vacant seats.

    ``carried_count`` is a flight's flow in one optimal solution. A flight is a ``bottleneck`` if one more vacant seat
    on it would increase the maximum flow by one. The network is time-expanded: flight arcs connect airports, and
    waiting arcs connect consecutive nodes at the same airport.
    """
    flights = materialize(
        flights.withColumn("ready", col("arrives") + connection_minutes)
    )
    onward_flights = flights.where(
        (col("origin") != home) & (col("origin") != col("destination"))
    )
    network_flights = union_by_name([onward_flights, flights.where("away_count > 0")])
    nodes = _build_time_expanded_nodes(
        onward_flights, network_flights.where(col("destination") != home)
    )

    arcs = network_flights
    for endpoint, join_keys, terminal in (
        ("tail", ["origin", "departs"], SOURCE),
        ("head", ["destination", "ready"], SINK),
    ):
        arcs = lookup(
            arcs,
            nodes.select("airport", "minute", "node").toDF(*join_keys, endpoint),
            join_keys,
        ).fillna(terminal, endpoint)
    capacity_expr = f"IF(tail = {SOURCE}, away_count, vacant_count) AS capacity"
    flight_arcs = arcs.selectExpr(
        "tail", "head", capacity_expr, "departs AS minute", "flight_code"
    )
    waiting_arcs = nodes.where("follows").selectExpr(
        "node - 1 AS tail", "node AS head", f"{INFINITE_CAPACITY} AS capacity", "minute"
    )

    flow = compute_maximum_flow(
        union_by_name([flight_arcs, waiting_arcs]), ["minute"], arcs_per_task
    )
    allocations = flow.where(f"tail != {SOURCE}").selectExpr(
        "flight_code", "flow AS carried_count", "bottleneck"
    )
    counts = flights.select("flight_code", "vacant_count", "away_count")
    return counts.join(allocations, "flight_code", "left").fillna(
        {"carried_count": 0, "bottleneck": False}
    )


def _build_time_expanded_nodes(
    departing_flights: DataFrame, arriving_flights: DataFrame
) -> DataFrame:
    """Assign a ``node`` to each (airport, minute) event. ``follows`` marks the start of a node that has a predecessor.

    Arrivals and the departures after them share a node until the next arrival, since all those connections are valid.
    """
    departures = departing_flights.selectExpr(
        "origin AS airport", "departs AS minute", "true AS leaves", "false AS lands"
    )
    grouped_events = departures.union(
        arriving_flights.selectExpr("destination", "ready", "false", "true")
    ).groupBy("airport", "minute")
    events = grouped_events.agg(
        bool_or("leaves").alias("leaves"), bool_or("lands").alias("lands")
    )
    airports = number_rows(events.select("airport").distinct(), ["airport"], "number")

    airport_window = Window.partitionBy("airport").orderBy("minute")
    flagged_events = events.withColumn(
        "follows", col("lands") & lag("leaves", default=False).over(airport_window)
    )
    node_id = shiftleft(col("number").cast("bigint"), 32) + count_if("follows").over(
        airport_window
    )
    return materialize(
        flagged_events.join(airports, "airport").select(
            "airport", "minute", node_id.alias("node"), "follows"
        )
    )
