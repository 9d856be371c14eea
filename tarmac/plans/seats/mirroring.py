"""Remap seats on return legs. A booking stores the same seat ids on both legs, even when the aircraft differ."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct

from tarmac.operators.joins import lookup, union_by_name
from tarmac.operators.numbering import number_within
from tarmac.plans.bookings.repairs import pair_flights
from tarmac.plans.seats.seat_maps import (
    FLIGHT_SECTION_KEY,
    build_seat_map,
    locate_seats,
    take_seats,
)
from tarmac.plans.seats.vacancy import vacant_seats
from tarmac.sources.scratch import materialize, materialize_counted
from tarmac.sources.store import Store

_POSITION_KEY = ["seat_row", "seat_placement", "seat_rank"]
_MOVE_KEY = ["return_booking", "old_seat_id"]


def find_seats_to_remap(
    trips: DataFrame, passengers: DataFrame, flights: DataFrame, seats: DataFrame
) -> DataFrame:
    """Find return-booking seats that exist only on the outbound aircraft, each with its ``matching_seat``, if any.

    The matching seat is on the return aircraft and has the same row, placement and rank within that row and placement.
    """
    for code_column, aircraft_column in (
        ("flight_code", "aircraft_id"),
        ("return_code", "return_aircraft"),
    ):
        trips = lookup(
            trips,
            flights.select("flight_code", "aircraft_id").toDF(
                code_column, aircraft_column
            ),
            code_column,
            "inner",
        )
    mixed_aircraft_trips = trips.where("NOT aircraft_id <=> return_aircraft")
    held_seats = passengers.selectExpr("booking_number AS return_booking", "seat_id")
    held_seats = lookup(
        held_seats, mixed_aircraft_trips, "return_booking", "inner"
    ).distinct()

    position_window = Window.partitionBy(
        "aircraft_id", "seat_row", "seat_placement"
    ).orderBy("seat_id")
    ranked_seats = seats.where("aircraft_id IS NOT NULL").withColumn(
        "seat_rank", row_number().over(position_window)
    )
    matching_seats = ranked_seats.selectExpr(
        "aircraft_id AS return_aircraft", *_POSITION_KEY, "seat_id AS matching_seat"
    )
    return lookup(
        held_seats.join(ranked_seats, ["seat_id", "aircraft_id"]),
        matching_seats,
        ["return_aircraft", *_POSITION_KEY],
    ).selectExpr(
        "return_booking",
        "seat_id AS old_seat_id",
        "return_code AS flight_code",
        "matching_seat",
    )


def assign_return_seats(
    moves: DataFrame, seat_map: DataFrame, seats: DataFrame
) -> DataFrame:
    """Add each move's ``outcome`` and ``new_seat_id``.

    A vacant matching seat goes to the lowest booking number that maps to it. A flight's k-th remaining move then
    gets its k-th lowest seat that is still vacant.
    """
    target_seats = lookup(
        locate_seats(moves.withColumn("seat_id", col("matching_seat"))),
        seat_map,
        FLIGHT_SECTION_KEY,
    )
    claims_by_seat = target_seats.where("vacant & bit != 0").groupBy(
        "flight_code", "matching_seat"
    )
    matched_moves = claims_by_seat.agg(F.min(struct(*_MOVE_KEY)).alias("first")).select(
        "first.*", "flight_code", "matching_seat"
    )
    matched_moves = materialize(
        matched_moves.withColumn("seat_id", col("matching_seat"))
    )

    unmatched_moves = number_within(
        moves.join(matched_moves, _MOVE_KEY, "left_anti"),
        ["flight_code"],
        _MOVE_KEY,
        "vacancy_rank",
    )
    remaining_seats = vacant_seats(take_seats(seat_map, matched_moves), seats).select(
        "flight_code", "vacancy_rank", "seat_id"
    )
    outcome_sql = (
        "IF(seat_id = matching_seat, 'matched', nvl2(seat_id, 'other_seat', 'no_seat'))"
    )
    assignments = union_by_name(
        [
            matched_moves,
            unmatched_moves.join(
                remaining_seats, ["flight_code", "vacancy_rank"], "left"
            ),
        ]
    )
    return assignments.selectExpr(
        *moves.columns, f"{outcome_sql} AS outcome", "seat_id AS new_seat_id"
    )


def mirror_return_seats(store: Store) -> DataFrame:
    """Update passengers' return seats in the store and return the assignments. The update is idempotent."""
    store.require_no_pending_loads()
    flights, seats, bookings, passengers = (
        store.flights,
        store.aircraft_seats,
        store.bookings,
        store.passengers,
    )
    trips = pair_flights(bookings, flights, store.flight_schedules)
    moves = materialize(find_seats_to_remap(trips, passengers, flights, seats))

    affected_flights = moves.select("flight_code").distinct()
    flights, bookings = (
        lookup(table, affected_flights, "flight_code", "left_semi")
        for table in (flights, bookings)
    )
    seat_map = materialize(build_seat_map(flights, seats, bookings, passengers))
    assignments, moved_count = materialize_counted(
        assign_return_seats(moves, seat_map, seats), "new_seat_id IS NOT NULL"
    )
    if moved_count:
        seat_updates = assignments.selectExpr(
            "return_booking AS booking_number", "old_seat_id AS seat_id", "new_seat_id"
        )
        passengers_with_updates = lookup(
            passengers, seat_updates, ["booking_number", "seat_id"]
        )
        store.replace_rows(
            "passengers",
            passengers_with_updates.withColumn(
                "seat_id", coalesce("new_seat_id", "seat_id")
            ),
        )
    return assignments
